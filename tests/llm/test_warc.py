"""Test WARC record parsing, archive round trips and corruption handling."""

import gzip
import hashlib
import io
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from ballotlink.llm import queries, warc
from ballotlink.llm.warc_records import format_record, read_records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    prose,
    run_reference_sql,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, make_df

PAGE_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = format_record({"WARC-Type": "resource"}, b"sound")


def make_gzip_member(block, length=None, fields=""):
    header = f"WARC/1.0\r\n{fields}content-LENGTH: {len(block) if length is None else length}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def read(archive):
    return list(read_records(io.BytesIO(archive)))


def test_records_are_framed_by_content_length_regardless_of_payload():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        VALID_RECORD,
        Random(0).randbytes(200_000),
        bytes(10**7),
    ]
    members = [make_gzip_member(block) for block in blocks]
    records = read(b"".join(members))
    assert [record.payload for record in records] == blocks
    assert [record.position for record in records] == [
        len(b"".join(members[:n])) for n in range(5)
    ]


def test_parses_sha256_digests_and_folded_header_fields():
    fields = f"WARC-Block-Digest: SHA-256:{hashlib.sha256(b'x').hexdigest()}\r\nNote: a\r\n b\r\n"
    (record,) = read(make_gzip_member(b"x", fields=fields))
    assert (record.payload, record.fields["note"]) == (b"x", "a b")


# Each member is corrupted on purpose.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_gzip_member(b"abc", length=2), "Content-Length"),
        (make_gzip_member(b"abc", length=10**30), "Content-Length"),
        (make_gzip_member(b"abc", length="many"), "Content-Length"),
        (
            make_gzip_member(b"abc", fields=f"WARC-Block-Digest: sha1:{'A' * 32}\r\n"),
            "block-digest",
        ),
        (
            make_gzip_member(
                b"abc", fields=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"
            ),
            "payload-digest",
        ),
        (gzip.compress(b"plain text"), "no WARC record"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (b"stray \x1f\x8b\x08 bytes", "header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_once_and_reads_adjacent_records(damaged, problem):
    before, corrupt, after = read(VALID_RECORD + damaged + VALID_RECORD)
    assert (before.payload, corrupt.payload, after.payload) == (
        b"sound",
        None,
        b"sound",
    )
    assert problem in corrupt.problem and corrupt.position == len(VALID_RECORD)


def test_detects_truncation_at_every_offset():
    for size in range(1, len(VALID_RECORD)):
        assert [
            bool(record.problem) for record in read(VALID_RECORD + VALID_RECORD[:size])
        ] == [False, True]


def test_corrupt_record_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut short.warc.gz").write_bytes(VALID_RECORD + VALID_RECORD[:-3])
    with pytest.raises(PythonException, match="ends inside"):
        warc.read_archives(spark, str(tmp_path)).collect()
    records = warc.read_archives(spark, str(tmp_path), strict=False)
    assert_rows_equal(
        records.selectExpr("payload", "isnull(problem)"),
        [(b"sound", True), (None, False)],
    )


def test_edge_case_pages_round_trip_and_only_large_duplicates_become_revisits(
    spark, out_dir
):
    rows = [(1, None, "é" * 3), (2, "http://a/é\r\nX: y", "é" * 3), (None, "", "é" * 3)]
    rows += [(-3, "http://b/?q=1#c", None), (4, "u", ""), *[(5, "u", "repeated")] * 2]
    pages = add_conflicting_columns(make_df(spark, PAGE_SCHEMA, *rows))
    assert warc.write_archives(pages, out_dir, min_revisit_bytes=6) == 7
    records = warc.read_archives(spark, out_dir)
    id_columns = warc.parse_page_id("record_id"), warc.parse_page_id("refers_to")
    expected = [
        (1, 2, "about:blank", 6, None),
        (2, None, "http://a/%C3%A9%0D%0AX:%20y", 6, "ééé".encode()),
        (None, 2, "about:blank", 6, None),
        (-3, None, "http://b/?q=1#c", 0, b""),
        (4, None, "u", 0, b""),
        *[(5, None, "u", 8, b"repeated")] * 2,
    ]
    assert_rows_equal(
        records.select(*id_columns, "url", "payload_bytes", "payload"), expected
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in Path(out_dir).glob("*.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 7 and content.count("ééé".encode()) == 1


def test_job_matches_reference_sql(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, prose(1, 50_000), *[prose(n % 3 * n) for n in range(90)]]
    pages = [(n, "http://a/", html) for n, html in enumerate(htmls)]
    data_dir = write_corpus(tmp_path, pages=pages)
    assert_rows_equal(
        queries.archived_pages(spark, data_dir),
        run_reference_sql("archived_pages", data_dir),
    )


def test_rejects_incomplete_write_but_reads_external_archives_without_markers(
    spark, tmp_path
):
    archive_dir = tmp_path / "crawl"
    pages = make_df(spark, "page_id long, url string, html string", (1, None, "a"))
    warc.write_archives(pages, str(archive_dir))
    (archive_dir / "_SUCCESS").unlink()
    for path in (archive_dir, tmp_path):
        with pytest.raises(Exception, match="started but not finished"):
            warc.read_archives(spark, str(path)).count()
    assert warc.read_archives(spark, str(archive_dir), strict=False).count() == 1
    (archive_dir / "_STARTED").unlink()
    assert warc.read_archives(spark, str(archive_dir)).count() == 1
