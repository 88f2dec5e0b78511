"""Content hashes of tables, used to detect stale saved results.

File names and modification times are not enough: a table can be rewritten with identical data, or
one sheet can change while the others do not. A content hash is therefore the row count and the sum
of the row hashes, over only the rows that a result depends on. It needs one scan, does not shuffle
the rows, and is independent of row order and partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from ballotlink.operators.columns import quoted, union_by_name

EMPTY_VERSION = "0"


def content_hash(columns: Sequence[str]) -> Column:
    """Return an aggregate hash that changes if a row is added, removed, duplicated or updated."""
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, columns))
    return expr(
        f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_args}) AS DECIMAL(28))))"
    )


def compute_content_hashes(tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Compute the :func:`content_hash` of each named table in a single job."""
    hash_dfs = [
        df.agg(lit(name).alias("name"), content_hash(df.columns).alias("version"))
        for name, df in tables.items()
    ]
    return dict(union_by_name(*hash_dfs).collect()) if hash_dfs else {}


def changed_inputs(
    recorded: Mapping[str, str], current: Mapping[str, str]
) -> list[str]:
    """Return the sorted names of inputs that were added, removed or changed."""
    return sorted(
        name
        for name in {*recorded, *current}
        if recorded.get(name) != current.get(name)
    )
