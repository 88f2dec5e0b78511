"""Read and write Parquet folders bucketed by a key, so that joins on the key avoid a shuffle.

Spark reads bucketing metadata only from its catalog. The store keeps that metadata instead, and the
folder is registered as an external table just long enough to plan the query. No persistent
metastore is needed, and dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballotlink.operators.columns import quoted
from ballotlink.sources.folders import Location


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ballotlink_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame, folder: Location, key: str, n_buckets: int, *partition_cols: str
) -> None:
    """Write one file per bucket in each partition directory defined by ``partition_cols``."""
    writer = df.repartition(n_buckets, key).write.partitionBy(*partition_cols)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.bucketBy(n_buckets, key).saveAsTable(
            table_name, "parquet", path=folder.absolute()
        )


def read_buckets(
    folder: Location, schema: StructType, key: str, n_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_buckets`, exposing its bucketing to the query planner."""
    escaped_path = folder.absolute().replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(folder.spark) as table_name:
        folder.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted(key)}) INTO {n_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return folder.spark.table(table_name)
