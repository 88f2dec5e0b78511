"""Ingest raw source files into the input tables that the jobs read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft

from ballotlink.errors import JobError
from ballotlink.layouts import TABLE_SCHEMAS
from ballotlink.operators.groups import with_global_row_number
from ballotlink.sources.batch_files import decode_binary_files
from ballotlink.sources.csv_scan import CsvScan, Dialect, scan_csv
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store

# Tables delivered in daily batches, mapped to the column that holds the snapshot label.
LABEL_COLUMNS = {"registry": "snapshot_label", "reviews": "sheet"}

# Columns that default to null when missing from the source files.
OPTIONAL_COLUMNS = {
    "profiles": ("collected_at",),
    "corrections": ("corrected_at",),
    "reviews": ("district_name", "party", "correcao", "reviewed_at"),
}

# Number of low bits in a generated row ID that hold the line number within the split.
_LINE_BITS = 33


def assign_row_ids(scan: CsvScan, after_row_id: int = 0) -> DataFrame:
    """Return the scanned rows with a ``row_id`` that increases by file name and position.

    IDs are not consecutive. They derive from the record's location, so task retries are
    deterministic.
    """
    splits = scan.splits.selectExpr("file AS _file", "start AS _start")
    # Materialize so that Spark knows the size and can broadcast instead of shuffling the records.
    split_ids = materialize(with_global_row_number(splits, splits.columns, "_split"))
    df = scan.rows().join(split_ids, splits.columns)
    row_id = after_row_id + shiftleft("_split", _LINE_BITS) + col("_line")
    return df.withColumn("row_id", row_id).drop("_split")


def read_table_from_csv(
    spark: SparkSession,
    path: str,
    table: str,
    constants: Mapping[str, str] | None = None,
    after_row_id: int = 0,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read a CSV file or folder and conform it to an input table's schema.

    Columns are matched by normalized header name, and extra columns are dropped. ``constants``
    supplies values for missing columns, such as an extract's label. If the files have no
    ``row_id``, increasing but non-consecutive IDs are generated after ``after_row_id``, ordered by
    file name and position in the file.
    """
    scan = scan_csv(spark, path, dialect=dialect)
    defaults = dict.fromkeys(OPTIONAL_COLUMNS.get(table, ())) | dict(constants or {})
    skip_row_ids = (
        "row_id" in scan.headings or "row_id" not in TABLE_SCHEMAS[table].names
    )
    optional_cols = defaults.keys() if skip_row_ids else {*defaults, "row_id"}
    scan.require_columns(
        [name for name in TABLE_SCHEMAS[table].names if name not in optional_cols]
    )
    missing_cols = defaults.keys() - scan.headings.keys()
    df = scan.rows() if skip_row_ids else assign_row_ids(scan, after_row_id)
    df = df.withColumns(
        {name: lit(defaults[name]) for name in missing_cols - {"row_id"}}
    )
    return df.select(
        *[col(field.name).cast(field.dataType) for field in TABLE_SCHEMAS[table]]
    )


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's non-empty files as the ``batch_files`` table, numbered in arrival order."""
    files = decode_binary_files(spark.read.load(folder, "binaryFile"))
    listing = files.select("modified_at", "file_name")
    file_ids = with_global_row_number(listing, listing.columns, "file_id").drop(
        "modified_at"
    )
    return files.join(file_ids, "file_name").select(*TABLE_SCHEMAS["batch_files"].names)


def import_table(
    spark: SparkSession,
    path: str,
    table: str,
    data_dir: str,
    constants: Mapping[str, str] | None = None,
    dialect: Dialect = Dialect(),
) -> None:
    """Overwrite an input table with the files at ``path``.

    For a labelled table, only the snapshots whose labels appear in the import are overwritten.
    """
    store = Store(spark, data_dir)
    if (store.root / f"{table}.parquet").exists():
        raise JobError(
            f"{table}.parquet in {data_dir} would be read instead of the import"
        )
    if table == "batch_files":
        store.save(read_drop_folder(spark, path), table)
    elif table in LABEL_COLUMNS:
        existing_df = store.load_many(table, store.labels(table), TABLE_SCHEMAS[table])
        max_row_id = existing_df.agg(F.max("row_id")).first()[0] or 0
        df = read_table_from_csv(spark, path, table, constants, max_row_id, dialect)
        store.save_each(df, table, LABEL_COLUMNS[table])
    else:
        store.save(
            read_table_from_csv(spark, path, table, constants, dialect=dialect), table
        )
