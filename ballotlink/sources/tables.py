"""Readers for input tables, each a Parquet file or folder with a declared schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballotlink.errors import SchemaError, MissingInputError
from ballotlink.layouts import TABLE_SCHEMAS, validate_schema
from ballotlink.session import run_concurrently
from ballotlink.sources.folders import Location
from ballotlink.sources.store import Store


def _validate_parquet_schema(
    location: Location, declared: StructType, what: str
) -> None:
    """Validate the stored schema, since an explicit read schema turns missing columns into nulls."""
    inferred_schema = location.spark.read.parquet(location.path).schema
    try:
        validate_schema(inferred_schema, declared, what)
    except SchemaError:
        # Partition columns are not in the files, and Spark infers their type: 0309 becomes an int.
        file_schema = location.spark.read.parquet(
            location.path, recursiveFileLookup=True
        ).schema
        partition_cols = set(inferred_schema.names) - set(file_schema.names)
        expected_schema = StructType(
            [field for field in declared if field.name not in partition_cols]
        )
        validate_schema(file_schema, expected_schema, what)


def read_table(
    spark: SparkSession, data_dir: str, name: str, declared: StructType | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, falling back to the snapshots imported under that name.

    The ``declared`` schema is required only for tables that are not in ``TABLE_SCHEMAS``.
    """
    location = Location(spark, data_dir) / f"{name}.parquet"
    declared = declared or TABLE_SCHEMAS[name]
    if location.exists():
        _validate_parquet_schema(location, declared, f"input table {name}")
        return (
            spark.read.schema(declared)
            .parquet(location.path)
            .selectExpr(*declared.names)
        )
    store = Store(spark, data_dir)
    if labels := store.labels(name):
        return store.load_many(name, labels, declared)
    raise MissingInputError(f"input table {name} not found in {data_dir}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, validating the schemas in their Parquet footers concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, name) for name in names]
    )
