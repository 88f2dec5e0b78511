"""Read the corpus tables and split their labels into training and held-out sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ballotlink.errors import MissingInputError
from ballotlink.operators.columns import require_columns
from ballotlink.sources.folders import Location

# Required columns per table. Additional columns are passed through.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "labels": ("doc_id",),
    "benchmark": ("item_id", "text"),
}
NUM_FOLDS = 4
HELD_OUT_FOLD = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, raising an error naming any missing table or column."""
    if not has_table(spark, data_dir, table):
        raise MissingInputError(f"input table {table} not found in {data_dir}")
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    require_columns(df, REQUIRED_COLUMNS[table], f"input table {table}")
    return df


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return Location(spark, f"{data_dir}/{table}.parquet").exists()


def is_held_out() -> Column:
    """Return a predicate for documents whose labels are held out from training for evaluation."""
    return (
        crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == HELD_OUT_FOLD
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the held-out fold."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())
