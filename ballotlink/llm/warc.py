"""Read WARC archives, and write pages to them with duplicate payloads stored only once."""

from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, regexp_extract, sha2, unhex, when

from ballotlink.llm.arrays import SLICE_BYTES
from ballotlink.llm.files import (
    CorruptFileError,
    create_output_dir,
    creating,
    file_exists,
    open_input_file,
    get_part_filename,
)
from ballotlink.llm.salting import with_group_aggregate
from ballotlink.llm.tasks import map_arrow_partitions, sanitize_text
from ballotlink.llm.warc_records import (
    WarcRecord,
    format_record,
    read_records,
    sha1_digest,
)
from ballotlink.sources.folders import Location

# The WARC 1.1 profile for a revisit record whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = {
    "file": "string",
    "position": "long",
    "record_id": "string",
    "record_type": "string",
    "url": "string",
    "date": "string",
    "refers_to": "string",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
    "problem": "string",
}

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_RECORDS_PER_BATCH = 10_000
_STARTED, _FINISHED = "_STARTED", "_SUCCESS"


def _format_record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`; null for other ids."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(page["original"]),
        }
    return format_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder_uri: str, date: str
) -> Iterator[dict]:
    if (first_batch := next(batches, None)) is None:
        return
    n_records = 0
    with creating(folder_uri, get_part_filename(".warc.gz")) as file:
        for batch in chain([first_batch], batches):
            file.write(
                b"".join(_format_page_record(page, date) for page in batch.to_pylist())
            )
            n_records += batch.num_rows
    yield {"n_records": [n_records]}


def write_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    fetched_at: datetime | None = None,
) -> int:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new folder; return the count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets the ``response`` record and the others get ``revisit`` records that refer to it.
    Duplicate rows are all written with the same record id, and a null id ranks lowest. Null HTML
    becomes an empty payload. A missing URL becomes ``about:blank``, and characters not allowed in a
    URI are percent-encoded. Other columns are ignored. An empty DataFrame produces no archives.
    Pages are never split across records. A ``_STARTED`` marker is written before the first archive
    and a ``_SUCCESS`` marker after the last.
    """
    output_dir = create_output_dir(pages_df.sparkSession, folder)
    (output_dir / _STARTED).write_text("")
    payloads_df = pages_df.select(
        col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    grouped_df = with_group_aggregate(
        payloads_df, "content", "page_id", "original", F.max, "page_id"
    )
    original_id = when(octet_length("payload") >= min_revisit_bytes, col("original"))
    records_df = grouped_df.select(
        "page_id", "url", "payload", original_id.alias("original")
    )
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_partition, folder_uri=output_dir.uri(), date=date)
    (n_records,) = (
        map_arrow_partitions(records_df, write_fn, "n_records long")
        .agg(F.sum("n_records"))
        .first()
    )
    (output_dir / _FINISHED).write_text("")
    return n_records or 0


def _record_to_row(uri: str, record: WarcRecord) -> tuple:
    get_field = record.fields.get
    payload = record.payload
    size = None if payload is None else len(payload)
    if get_field("warc-type") == "revisit":
        content_length = record.http_fields.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
    field_names = (
        "record-id",
        "type",
        "target-uri",
        "date",
        "refers-to",
        "payload-digest",
    )
    field_values = [get_field(f"warc-{name}") for name in field_names]
    return uri, record.position, *field_values, size, payload, record.problem


def _require_write_complete(folder: str, exists: Callable[[str], bool]) -> None:
    if exists(f"{folder}/{_STARTED}") and not exists(f"{folder}/{_FINISHED}"):
        raise CorruptFileError(f"the writing of {folder} was started but not finished")


def _read_files(batches: Iterator[pa.RecordBatch], strict: bool) -> Iterator[dict]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        if strict:
            _require_write_complete(uri.rpartition("/")[0], file_exists)
        with open_input_file(uri) as file:
            for record in read_records(file):
                if strict and record.problem:
                    raise CorruptFileError(
                        f"{uri} at {record.position}: {record.problem}"
                    )
                rows.append(_record_to_row(uri, record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes > SLICE_BYTES or len(rows) == _RECORDS_PER_BATCH:
                    yield dict(zip(RECORD_COLUMNS, zip(*rows)))
                    rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(RECORD_COLUMNS, zip(*rows)))


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read every record in the ``*.warc.gz`` files under ``path`` with the ``RECORD_COLUMNS`` schema.

    Each file is streamed by a single task, which verifies lengths and digests. A revisit record has
    a null ``payload`` but carries the size and digest of the payload it refers to. In ``strict``
    mode a corrupt record fails the job; otherwise it yields a row with ``problem`` set, and later
    valid records are still read. Likewise, incomplete output from :func:`write_archives` can only
    be read with ``strict=False``.
    """
    if strict:
        _require_write_complete(path, lambda marker: Location(spark, marker).exists())
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    paths_df = files_df.select(col("_metadata.file_path").alias("path"))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_COLUMNS.items()
    )
    return map_arrow_partitions(paths_df, partial(_read_files, strict=strict), schema)
