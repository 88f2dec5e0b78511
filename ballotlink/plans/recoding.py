"""Convert manually maintained CSV files with mixed dialects to a single format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

from ballotlink.operators.columns import clean_names, quoted
from ballotlink.operators.quality import (
    counted,
    require_counts_reconcile,
    require_same_rows,
    total,
)
from ballotlink.sources.csv_scan import LATIN_1, SEPARATORS, Dialect, scan_csv
from ballotlink.sources.store import CURRENT, Store
from ballotlink.sources.text_files import (
    matches_file_filter,
    read_records,
    write_records,
)

RECODED_EXPORT = "exports/recoded_csv"
FILE_REPORT = "reports/recoded_files"
CORRUPT_RECORDS_TABLE = "broken_records"
REJECTED_FILES_TABLE = "refused_files"
SOURCE_FORMAT_COLUMNS = ("source_separator", "source_encoding")


def _with_decoded_paths(df: DataFrame) -> DataFrame:
    return df.withColumn("file", url_decode(replace("file", lit("+"), lit("%2B"))))


def recode_folder(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    *,
    include: str = "",
    exclude: str | None = None,
    separator: str | None = None,
    encoding: str | None = None,
    multiline: bool = True,
    fallback: str = LATIN_1,
    quarantine: bool = False,
) -> DataFrame:
    """Convert CSV files with unknown separators and encodings to comma-separated UTF-8.

    The ``separator`` and ``encoding`` are detected per file unless specified. The export contains
    the union of all input columns under their original headers, followed by each record's source
    dialect. The previous export and per-file report are replaced only if the new export round-trips
    exactly. Returns the records as read back, with sanitized column names.

    A record that does not match its header, or an unreadable file, fails the job. With
    ``quarantine``, the full record is saved to the corrupt records table instead, and the file is
    listed in the rejected files table. Corrupt and converted counts must sum to the input count.
    """
    file_filter = matches_file_filter("_metadata.file_name", include, exclude)
    dialect = Dialect(separator, encoding, multiline, fallback)
    scan = scan_csv(spark, folder, file_filter, dialect, skip_refused=quarantine)
    files_df = _with_decoded_paths(scan.files()).replace(SEPARATORS, subset="separator")
    corrupt_df = _with_decoded_paths(
        scan.broken() if quarantine else scan.broken().limit(0)
    )
    headers = [*scan.headings.values(), *SOURCE_FORMAT_COLUMNS]
    records_df = (
        scan.rows(skip_broken=quarantine)
        .select(*map(quoted, scan.headings), "_separator", "_encoding")
        .replace(SEPARATORS, subset="_separator")
        .toDF(*clean_names([*scan.headings, *SOURCE_FORMAT_COLUMNS]))
    )

    def publish(store: Store) -> DataFrame:
        observed_df, metrics = counted(records_df)
        export_path = store.export(
            RECODED_EXPORT,
            CURRENT,
            lambda path: write_records(observed_df, path, ",", headers),
        )
        (n_records,) = store.save(files_df, FILE_REPORT).agg(total("n_records")).first()
        store.save(_with_decoded_paths(scan.refused), REJECTED_FILES_TABLE)
        n_corrupt = store.save(corrupt_df, CORRUPT_RECORDS_TABLE).count()
        require_counts_reconcile(
            n_records, {"converted": metrics.get["rows"], "broken": n_corrupt}, folder
        )
        converted_df = read_records(spark, export_path, records_df.schema).select(
            *map(quoted, records_df.columns)
        )
        require_same_rows(records_df, converted_df, "the converted CSV")
        return converted_df

    return Store(spark, out_dir).transact(publish)
