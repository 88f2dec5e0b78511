"""Equi-joins that stay balanced when the join key is skewed.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from
a shuffle. An input that was just grouped by the join key normally skips its shuffle, which disables
skew handling. These joins therefore always compare with ``<=>``, whose partitioning differs from
that of a ``groupBy``. No broadcast is forced: Spark picks one when a side is below the threshold.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from ballotlink.errors import SchemaError
from ballotlink.operators.columns import quoted, require_columns, union_by_name
from ballotlink.session import get_shuffle_partitions, get_num_partitions
from ballotlink.sources.folders import materialize

# Column names shared by both sides, or a mapping from left to right column names.
JoinKeys = Sequence[str] | Mapping[str, str]

MAX_PAIRS_PER_TILE = 250_000
# Target number of input rows per task in a tiled join, counting both sides.
TASK_ROWS = 250_000


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    return dict(on) if isinstance(on, Mapping) else {name: name for name in on}


def _distinct_keys(rows: DataFrame, on: JoinKeys) -> DataFrame:
    key_cols = dict.fromkeys(normalize_join_keys(on).values())
    require_columns(rows, key_cols, "the right side")
    return rows.selectExpr(*map(quoted, key_cols)).distinct()


def join(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, keeping the left side's key columns.

    With ``null_safe``, null keys match each other; without it, they match nothing.
    Non-key columns present on both sides get the suffixes ``_x`` and ``_y``.
    """
    keys = normalize_join_keys(on)
    require_columns(left, keys, "the left side")
    require_columns(right, keys.values(), "the right side")
    key_aliases = {name: f"_right_key_{position}" for position, name in enumerate(keys)}
    value_cols = [name for name in right.columns if name not in keys.values()]
    if how in ("semi", "anti"):
        value_cols = []
    collisions = set(value_cols) & set(left.columns)

    right = right.selectExpr(
        *[f"{quoted(keys[name])} AS {alias}" for name, alias in key_aliases.items()],
        *[
            f"{quoted(n)} AS {quoted(n + '_y')}" if n in collisions else quoted(n)
            for n in value_cols
        ],
    )
    if not null_safe:
        right = right.filter(
            " AND ".join(f"{alias} IS NOT NULL" for alias in key_aliases.values())
        )
    if collisions:
        left = left.withColumnsRenamed(
            {name: f"{name}_x" for name in collisions - set(keys)}
        )
    condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return left.join(right, expr(condition), how).drop(*key_aliases.values())


def left_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, *, null_safe: bool = True
) -> DataFrame:
    """Left join two DataFrames; the row count is preserved if the right keys are unique."""
    return join(left, right, on, "left", null_safe=null_safe)


def natural_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on all column names that the two DataFrames share."""
    common_cols = [name for name in left.columns if name in right.columns]
    if not common_cols:
        raise SchemaError(
            f"{left.columns} and {right.columns} have no column in common"
        )
    return left_join(left, right, common_cols)


def semi_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, *, null_safe: bool = True
) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return join(rows, _distinct_keys(other, on), on, "semi", null_safe=null_safe)


def anti_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, *, null_safe: bool = True
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return join(rows, _distinct_keys(other, on), on, "anti", null_safe=null_safe)


def with_membership_flags(
    rows: DataFrame, on: JoinKeys, *, null_safe: bool = True, **lookups: DataFrame
) -> DataFrame:
    """Add a non-null flag per named lookup table, true if that table contains the row's key.

    The lookup tables are unioned first, so ``rows`` is shuffled once however many there are.
    """
    keys = [quoted(name) for name in normalize_join_keys(on).values()]
    lookup_keys = union_by_name(
        *[df.selectExpr(*keys, f"true AS {flag}") for flag, df in lookups.items()]
    )
    flags_by_key = lookup_keys.groupBy(*keys).agg(
        *[F.max(flag).alias(flag) for flag in lookups]
    )
    flagged = left_join(rows, flags_by_key, on, null_safe=null_safe)
    return flagged.withColumns({flag: isnotnull(flag) for flag in lookups})


def find_missing_keys(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys of ``rows``, including null, that are missing from ``listed``.

    ``listed`` must have one row per key. Neither side is skewed once the keys of ``rows`` are
    deduplicated, so this join uses plain equality, which avoids shuffling a table bucketed by key.
    """
    return rows.select(key).distinct().join(listed.select(key), key, "anti")


def find_unreferenced_rows(listed: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Return ``listed`` rows whose key is not in ``rows``; the reverse of :func:`find_missing_keys`."""
    return listed.join(rows.select(key).distinct(), key, "anti").select(*listed.columns)


def _plan_tiles(left: DataFrame, right: DataFrame, tile_pairs: int) -> DataFrame:
    """Compute the row count and number of slices on each side for every hot ``tile_key``.

    Tiles are roughly square, which minimizes row replication (Okcan and Riedewald, SIGMOD 2011),
    and the number of tiles per key is capped at what is needed to keep every task busy.
    """
    all_keys = left.selectExpr("tile_key", "1 AS side").union(
        right.selectExpr("tile_key", "2")
    )
    n_left, n_right = (greatest(name, lit(1)) for name in ("n_left", "n_right"))
    max_tiles = 4 * get_shuffle_partitions(left.sparkSession)
    n_tiles = least(ceil(n_left / tile_pairs * n_right), lit(max_tiles))
    left_slices = least(ceil(sqrt(n_tiles * n_left / n_right)), n_tiles)
    return (
        all_keys.groupBy("tile_key")
        .agg(
            expr("count_if(side = 1) AS n_left"), expr("count_if(side = 2) AS n_right")
        )
        .filter(n_tiles > 1)
        .withColumns(
            {"left_slices": left_slices, "right_slices": ceil(n_tiles / left_slices)}
        )
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    ids: tuple[str, str],
    how: str = "inner",
    *,
    null_safe: bool = True,
    tile_pairs: int = MAX_PAIRS_PER_TILE,
) -> DataFrame:
    """Perform an inner or left many-to-many join, splitting hot keys into tiles across tasks.

    A key's output grows with the product of its two sides, which AQE cannot detect from the input
    size. So each side of a key with more than ``tile_pairs`` pairs is salted into slices by its
    column in ``ids``, and each pair of slices gets its own join key. Every other key is a single
    tile, and each side is shuffled once. ``n_left`` and ``n_right`` hold the row counts for each
    row's key. Both inputs are scanned three times, so they should be materialized.
    """
    # Array equality treats null elements as equal, so tiles can use a plain equi-join.
    key = array(*[col(name).cast("string") for name in on]).cast("array<string>")
    tile_cols = ["tile_key", "left_slice", "right_slice"]
    collisions = (set(left.columns) & set(right.columns)) - set(on)
    left = left.withColumn("tile_key", key)
    right = (right if null_safe else right.dropna(subset=list(on))).withColumn(
        "tile_key", key
    )
    tile_plan = materialize(_plan_tiles(left, right, tile_pairs))
    n_partitions = get_num_partitions(
        left.sparkSession, left.select().union(right.select()).count(), TASK_ROWS
    )

    def salt_and_replicate(
        rows: DataFrame, id_col: str, side: str, other: str, suffix: str
    ) -> DataFrame:
        n_slices, n_other_slices = (
            coalesce(f"{s}_slices", lit(1)) for s in (side, other)
        )
        salt_cols = {
            f"{side}_slice": 1 + pmod(xxhash64(id_col), n_slices),
            f"{other}_slice": explode(sequence(lit(1), n_other_slices)),
        }
        return (
            left_join(rows, tile_plan, ["tile_key"])
            .withColumns(salt_cols)
            .drop("left_slices", "right_slices")
            # An explicit partition count stops AQE from coalescing tiles because their input is small.
            .repartition(n_partitions, *tile_cols)
            .withColumn(f"n_{side}", coalesce(f"n_{side}", count("*").over(by_tile)))
            .withColumnsRenamed({name: name + suffix for name in collisions})
        )

    by_tile = Window.partitionBy(*tile_cols)
    salted_left = salt_and_replicate(
        left, ids[0], "left", "right", "_x"
    ).withColumnRenamed("n_right", "n_expected")
    salted_right = salt_and_replicate(right, ids[1], "right", "left", "_y").drop(
        *on, "n_left"
    )
    pairs = salted_left.join(salted_right.hint("merge"), tile_cols, how)
    if how == "left":
        # Drop null-padded rows from tiles with no right rows if the key has matches in other tiles.
        pairs = pairs.filter("n_right > 0 OR nvl(n_expected, 0) = 0").fillna(
            {"n_right": 0}
        )
    return pairs.drop(*tile_cols, "n_expected")
