"""Count the row pairs that match on each of several column sets, without generating the pairs.

The pair count for a set is the sum of the products of both sides' group sizes. Sets with the same
first column form a family, and a row is shuffled once per family, by the columns common to all its
sets. Only then is it exploded per set, in tasks of bounded size. Hot keys that are too large for one
task skip the repartition, so map-side aggregation reduces them before their shuffle.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, pmod, size, xxhash64

from ballotlink.operators.columns import explode_records
from ballotlink.session import get_num_partitions

# Approximate maximum number of groups per task.
TASK_GROUPS = 2**19
# Number of hash buckets, which bounds the list of hot buckets collected to the driver.
_CELLS = 2**18


class PairCount(NamedTuple):
    """The number of pairs that match on a column set, in total and in the largest block."""

    pairs: int = 0
    largest_block: int = 0


def _mask_columns(columns: Sequence[str], mask_col: str) -> list[Column]:
    """Return the columns, each set to null unless its bit is set in ``mask_col``."""
    return [
        expr(f"if(bit_get({mask_col}, {bit}) = 1, {name}, NULL)").alias(name)
        for bit, name in enumerate(columns)
    ]


def _explode_by_family(
    df: DataFrame, columns: Sequence[str], bitmasks: Sequence[int]
) -> tuple[DataFrame, Column]:
    """Emit each row once per family whose common columns are all non-null in that row.

    Also returns an expression for the array of bitmasks in each row's family.
    """
    families = {}
    for mask in bitmasks:
        families.setdefault(mask & -mask, []).append(mask)
    family_records = explode_records(
        {"family": family_id, "common": reduce(and_, masks), "used": -lowest_bit}
        for family_id, (lowest_bit, masks) in enumerate(families.items())
    )
    non_null_mask = " + ".join(
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(columns)
    )
    bucket = pmod(
        xxhash64("family", *_mask_columns(columns, "common")), lit(_CELLS)
    ).alias("cell")
    family_masks = array(*map(lit, families.values()))[col("family")]
    exploded = df.select("*", expr(non_null_mask).alias("filled"), family_records)
    exploded = exploded.filter("common & filled = common")
    return (
        exploded.select(
            "is_left", "family", "filled", bucket, *_mask_columns(columns, "used")
        ),
        family_masks,
    )


def count_pairs(
    left: DataFrame, right: DataFrame, columns: Sequence[str], bitmasks: Iterable[int]
) -> dict[int, PairCount]:
    """For each column set, count the left-right pairs that are equal and non-null in all its columns.

    Each set is a bitmask in which bit i selects ``columns[i]``. Both inputs are scanned several
    times, so they should be materialized.
    """
    bitmasks = list(bitmasks)
    unioned = left.selectExpr(*columns, "true AS is_left").union(
        right.selectExpr(*columns, "false")
    )
    exploded, family_masks = _explode_by_family(unioned, columns, bitmasks)
    bucket_sizes = exploded.groupBy("cell").agg(
        F.sum(size(family_masks)).alias("groups")
    )
    hot_buckets = bucket_sizes.filter(col("groups") > TASK_GROUPS).collect()
    is_hot = col("cell").isin([bucket for bucket, _ in hot_buckets])
    n_partitions = get_num_partitions(
        left.sparkSession, unioned.count() * len(bitmasks), TASK_GROUPS
    )

    def count_block_pairs(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("bits", explode(family_masks))
            .filter("bits & filled = bits")
            .groupBy("cell", "bits", *_mask_columns(columns, "bits"))
            .agg(
                expr("count_if(is_left) AS n_left"),
                expr("count_if(NOT is_left) AS n_right"),
            )
            .filter("n_left > 0 AND n_right > 0")
            .selectExpr("bits", "cast(n_left AS decimal(18)) * n_right AS pairs")
        )

    repartitioned = exploded.filter(~is_hot).repartition(n_partitions, "cell")
    by_mask = (
        count_block_pairs(repartitioned)
        .union(count_block_pairs(exploded.filter(is_hot)))
        .groupBy("bits")
    )
    totals = by_mask.agg(F.sum("pairs"), F.max("pairs")).collect()
    counts = {
        mask: PairCount(int(pairs), int(largest_block))
        for mask, pairs, largest_block in totals
    }
    return dict.fromkeys(bitmasks, PairCount()) | counts
