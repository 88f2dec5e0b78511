"""Publish a delivery to the client. Each export is read back and verified before it is committed."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ballotlink.layouts import DELIVERY_SCHEMA, DELIVERY_COLUMNS
from ballotlink.operators.columns import conform_to_template, union_by_name
from ballotlink.operators.quality import (
    counted,
    require_counts_reconcile,
    require_same_rows,
)
from ballotlink.session import run_concurrently
from ballotlink.sources.store import CURRENT, Store
from ballotlink.sources.tables import read_table
from ballotlink.sources.text_files import (
    read_export,
    read_json,
    write_json,
    write_records,
)

RELEASE_TABLE = "delivery"
CSV_EXPORTS = {",": "exports/comma_csv", ";": "exports/semicolon_csv"}
JSON_EXPORT = "exports/json"


class SavedTable(NamedTuple):
    """A saved table and the row counts of the steps that produced it."""

    rows: DataFrame
    counts: dict[str, int]


def load_release(store: Store, label: str) -> DataFrame:
    """Load a completed release with the delivery schema."""
    return store.load(RELEASE_TABLE, label, DELIVERY_SCHEMA)


def to_delivery_schema(rows: DataFrame) -> DataFrame:
    """Conform the rows to the delivery schema, dropping intermediate columns."""
    return conform_to_template(rows, DELIVERY_COLUMNS, "the delivery")


def publish_csv(
    store: Store,
    rows: DataFrame,
    separator: str,
    label: str = CURRENT,
    export_name: str | None = None,
) -> DataFrame:
    """Replace a CSV export after verifying its row count, and return the rows as read back."""

    def read_back(path: str) -> DataFrame:
        return read_export(store.spark, path, rows.schema, separator)

    def write_and_verify(path: str) -> None:
        observed_df, metrics = counted(rows)
        write_records(observed_df, path, separator)
        require_counts_reconcile(
            metrics.get["rows"],
            {"read back": read_back(path).count()},
            "the CSV export",
        )

    return read_back(
        store.export(export_name or CSV_EXPORTS[separator], label, write_and_verify)
    )


def publish_json(store: Store, rows: DataFrame, label: str = CURRENT) -> DataFrame:
    """Replace a JSON Lines export after verifying an exact round trip, and return it as read back."""

    def write_and_verify(path: str) -> None:
        write_json(rows, path)
        require_same_rows(
            rows, read_json(store.spark, path, rows.schema), "the JSON export"
        )

    return read_json(
        store.spark, store.export(JSON_EXPORT, label, write_and_verify), rows.schema
    )


def delivery_export_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the delivery as comma- and semicolon-separated CSV, and return both as read back."""
    delivered = read_table(spark, data_dir, "delivered")
    store = Store(spark, out_dir)

    def publish(separator: str) -> DataFrame:
        exported_df = publish_csv(store, delivered, separator)
        return exported_df.select(lit(separator).alias("separator"), "*")

    return union_by_name(
        *run_concurrently(
            spark, *[partial(publish, separator) for separator in CSV_EXPORTS]
        )
    )


def delivery_export_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the delivery as JSON Lines, and return it as read back."""
    return publish_json(Store(spark, out_dir), read_table(spark, data_dir, "delivered"))
