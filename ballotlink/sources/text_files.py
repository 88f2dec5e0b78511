"""CSV and JSON Lines readers and writers that preserve leading zeros, whitespace and quotes.

Spark's CSV reader cannot distinguish null, the empty string and the literal null token: all three
are read back as null. :func:`read_records` and JSON Lines preserve the distinction. Writers never
overwrite; the store gives each export a new folder.
"""

from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace
from pyspark.sql.types import StringType, StructType

from ballotlink.errors import JobError, SchemaError
from ballotlink.functions.text import Text
from ballotlink.functions.values import matches
from ballotlink.operators.columns import quoted
from ballotlink.sources.csv_scan import NULL_TOKEN, UTF_8, Dialect, scan_csv
from ballotlink.sources.folders import Location, make_file_writer

# By default Spark writes timestamps with only millisecond precision.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def matches_file_filter(file_name: Text, include: str, exclude: str | None) -> Column:
    """Return whether a file name matches the ``include`` regex but not the ``exclude`` regex."""
    is_included = matches(file_name, include)
    return is_included & ~matches(file_name, exclude) if exclude else is_included


def write_csv(
    rows: DataFrame, path: str, separator: str = ",", folders_by: Sequence[str] = ()
) -> None:
    """Write CSV files for spreadsheets, with a header, all fields quoted, and null as ``NA``."""
    writer = rows.write.partitionBy(*folders_by).options(
        **_CSV_OPTIONS, **_TIME_FORMATS
    )
    writer.csv(path, sep=separator, quoteAll=True, lineSep="\n")


def _quote_field(value: Column) -> Column:
    return concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))


def write_lines(lines: DataFrame, path: str, header: bytes) -> None:
    """Write a binary column of newline-terminated lines to a new folder, one ``.csv`` per task.

    Each task commits its own file under a name that is stable across retries. An empty DataFrame
    produces a single header-only file.
    """
    folder = Location(lines.sparkSession, path)
    if folder.exists():
        raise JobError(f"the output folder {path} exists already")
    write_file = make_file_writer(folder)

    def batch_to_buffer(batch: pa.RecordBatch) -> pa.Buffer:
        values = batch[0].cast(pa.large_binary())
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = memoryview(offsets_buffer).cast("q")[values.offset :]
        return data_buffer[offsets[0] : offsets[len(values)]]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = map(batch_to_buffer, batches)
        if (first_chunk := next(chunks, None)) is not None:
            file_name = f"part-{TaskContext.get().partitionId():06d}.csv"
            write_file(file_name, chain([header, first_chunk], chunks))
        return iter(())

    lines.mapInArrow(write_partition, lines.schema).write.format("noop").mode(
        "append"
    ).save()
    if not folder.exists():
        (folder / "part-000000.csv").write_bytes(header)


def write_records(
    rows: DataFrame,
    path: str,
    separator: str = ",",
    headings: Sequence[str] | None = None,
) -> None:
    """Write CSV files with a header, quoting only strings so that null is an unquoted ``NA``.

    Spark's CSV writer quotes the null token whenever it quotes all strings, and with quoting
    disabled it still wraps values containing a line break in NUL characters. Records are therefore
    serialized by a column expression, and tasks only copy the bytes to the files.
    """
    fields = []
    for name, dtype in rows.dtypes:
        value = col(quoted(name))
        field = _quote_field(value) if dtype == "string" else value.cast("string")
        fields.append(coalesce(field, lit(NULL_TOKEN)))
    headings = headings or rows.columns
    header = separator.join('"' + name.replace('"', '""') + '"' for name in headings)
    line = concat(concat_ws(separator, *fields), lit("\n")).cast("binary")
    write_lines(rows.select(line.alias("line")), path, f"{header}\n".encode())


def _cast_to_schema(columns: Sequence[str], schema: StructType) -> list[Column]:
    return [
        col(quoted(name)).cast(f.dataType).alias(f.name)
        for name, f in zip(columns, schema)
    ]


def read_records(
    spark: SparkSession, path: str, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read :func:`write_records` output losslessly, with each raw record in ``csv_record``."""
    scan = scan_csv(spark, path, dialect=Dialect(separator, UTF_8))
    typed_cols = _cast_to_schema(list(scan.headings), schema)
    return scan.rows(exact=True).select(*typed_cols, col("_record").alias("csv_record"))


def read_export(
    spark: SparkSession, path: str, schema: StructType, separator: str
) -> DataFrame:
    """Read an export as a client's standard CSV reader would, failing on malformed records.

    Each file is streamed by a single task, just as it was written by a single task.
    """
    reader = spark.read.options(**_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST")
    df = reader.csv(path, schema, sep=separator, multiLine=True, lineSep="\n")
    columns = [
        (quoted(field.name), isinstance(field.dataType, StringType)) for field in schema
    ]
    return df.selectExpr(
        *[f"nullif({c}, '') AS {c}" if is_string else c for c, is_string in columns]
    )


def read_csv(spark: SparkSession, path: str, dialect: Dialect = Dialect()) -> DataFrame:
    """Read a CSV file or folder in any dialect as string columns with normalized names."""
    return scan_csv(spark, path, dialect=dialect).values()


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    include: str,
    exclude: str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Union the files in a folder that pass :func:`matches_file_filter`, cast to ``schema``.

    Every file's normalized header must match the schema's column names. The file name filter
    prunes the file listing, so excluded files are never opened.
    """
    scan = scan_csv(
        spark,
        folder,
        matches_file_filter("_metadata.file_name", include, exclude),
        dialect,
    )
    for layout in scan.layouts:
        if layout.names != schema.names:
            raise SchemaError(
                f"{layout.example} is headed {layout.header}, expected {schema.names}"
            )
    return scan.rows().select(*_cast_to_schema(schema.names, schema))


def write_json(rows: DataFrame, path: str) -> None:
    """Write a folder of JSON Lines files, including null fields in every object."""
    rows.write.options(**_TIME_FORMATS).json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema, failing on malformed records."""
    return spark.read.json(path, schema, mode="FAILFAST")
