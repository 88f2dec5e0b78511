"""Test CSV dialect detection and parsing against Python's csv module. All data is synthetic."""

import csv
import gzip
import io
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, spark_partition_id

from ballotlink.errors import JobError, SchemaError
from ballotlink.layouts import REGISTRY_COLUMNS
from ballotlink.operators.groups import with_global_row_number
from ballotlink.plans import recoding, registry
from ballotlink.sources import csv_scan
from ballotlink.sources.csv_scan import Dialect, scan_csv
from tests.support import assert_rows_equal

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}
VALUE_FRAGMENTS = [
    "a",
    "007",
    "ç",
    " ",
    ",",
    ";",
    "\t",
    '"',
    '""',
    "\\",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    "NA",
]


def write_files(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / f"{name}.csv").write_bytes(content)
    return str(folder)


def to_csv_bytes(rows, separator, line_terminator, encoding):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator=line_terminator).writerows(
        rows
    )
    return buffer.getvalue().encode(encoding)


def test_reads_multiline_values_across_splits_in_parallel(spark, tmp_path, configured):
    configured(SMALL_SPLIT_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng, expected, files = Random(0), [], {}
    dialects = [(",", "\n", "UTF-8"), (";", "\r\n", "Latin-1"), ("\t", "\r\n", "UTF-8")]
    for index, (separator, line_terminator, encoding) in enumerate(dialects):
        rows = [
            ["".join(rng.choices(VALUE_FRAGMENTS, k=n % 5)) for _ in "abc"]
            for n in range(100)
        ]
        rows += [["plain", "é", str(n)] for n in range(130)]
        rows += [
            ["longer than a split", 'x,y;z\n""\n' * 200, "end"],
            ["N", "last", "row"],
        ]
        content = to_csv_bytes(
            [["N", "OBS; NOTA,\nDATA", "Ç"], *rows],
            separator,
            line_terminator,
            encoding,
        )
        files[f"f{index}"] = content[: len(content) - index % 2 * len(line_terminator)]
        for row in rows:
            expected.append(
                (*[None if v in ("", "NA") else v for v in row], separator, encoding)
            )
    scan = scan_csv(spark, write_files(tmp_path, **files))
    rows = scan.rows().orderBy("_file", "_start", "_line")
    assert (
        rows.select("n", "obs_nota_data", "c", "_separator", "_encoding").collect()
        == expected
    )
    assert_rows_equal(scan.files().select("n_records"), [[232]] * 3)
    split_type_counts = Counter(
        (s.is_tangled, s.n_opening > 0) for s in scan.splits.collect()
    )
    assert len(split_type_counts) == 3 and split_type_counts.total() > 20
    assert scan.lines.select(spark_partition_id()).distinct().count() > 20


def test_quotes_in_unquoted_fields_are_literal_between_multiline_values(
    spark, tmp_path, configured
):
    configured(SMALL_SPLIT_CONF)
    rng = Random(1)

    def make_random_field():
        if rng.random() < 0.5:
            return rng.choice(['5" disk', 'ZÉ "TUDO', 'a""', ' "x"', "plain", ""])
        value = "".join(
            rng.choices(VALUE_FRAGMENTS, k=rng.choice([0, 1, 2, 3, 5] * 20 + [900]))
        )
        return '"' + value.replace('"', '""') + '"'

    csv_by_separator = {}
    for separator in ",;\t":
        records = [
            ['a"', 'b"', "c"],
            *[[make_random_field() for _ in "abc"] for _ in range(400)],
        ]
        csv_by_separator[separator] = "\n".join(map(separator.join, records))
    expected = [
        tuple(None if value in ("", "NA") else value for value in row)
        for separator, text in csv_by_separator.items()
        for row in list(csv.reader(io.StringIO(text, newline=""), delimiter=separator))[
            1:
        ]
    ]
    files = {
        f"f{index}": text.encode()
        for index, text in enumerate(csv_by_separator.values())
    }
    rows = scan_csv(spark, write_files(tmp_path, **files)).rows().coalesce(2).collect()
    assert [row[:3] for row in sorted(rows, key=lambda row: row[3:6])] == expected


def test_rejects_oversized_quoted_value_before_loading_it_in_one_task(
    spark, tmp_path, configured, monkeypatch
):
    configured(SMALL_SPLIT_CONF)
    monkeypatch.setattr(csv_scan, "RUNAWAY_BYTES", 2000)
    folder = write_files(tmp_path, bad=b'a,b\n1,"2\n' + b"3,4\n" * 1000 + b'5,6"\n')
    with pytest.raises(
        SchemaError, match="bad.csv leaves a quote open for over 2000 bytes"
    ):
        scan_csv(spark, folder)


def test_detects_separator_and_encoding_per_file(spark, tmp_path):
    cases = {
        "quoted": (b'a,"OBS; NOTA; X"\n1,"2;3;4"\n', ",", "UTF-8", "1"),
        "decimals": (
            b"a;price, net, in R$\n1,5;2\n3;4\n5,5;6,5\n",
            ";",
            "UTF-8",
            "5,5",
        ),
        "names": (b"a\tlast, first\nx;y\tVel\nz\tVel, Ana\n", "\t", "UTF-8", "z"),
        "single": (b"\n\r\na\na\n", ",", "UTF-8", "a"),
        "marked": ('﻿"a";b\né;\n'.encode(), ";", "UTF-8", "é"),
        "late": (b"a,b\n" + "é,1\n".encode() * 50 + b"\xe9,2", ",", "Latin-1", "é"),
    }
    folder = write_files(
        tmp_path, empty=b"", blank=b"\r\n", **{n: case[0] for n, case in cases.items()}
    )
    name = regexp_extract("_file", r"(\w+)\.csv", 1)
    detected_df = (
        scan_csv(spark, folder)
        .rows()
        .groupBy(name, "_separator", "_encoding")
        .agg(F.max("a"))
    )
    assert_rows_equal(detected_df, [(name, *case[1:]) for name, case in cases.items()])


def test_collects_only_distinct_headers_to_driver(spark, tmp_path, monkeypatch):
    files = {f"f{n}": [b"a,b\n%d,x\n", b"B;A\ny;%d\n"][n % 2] % n for n in range(30)}
    dataframe_cls = type(spark.range(0))
    collect_sizes = []
    original_collect = dataframe_cls.collect

    def spy_collect(df):
        collect_sizes.append(len(collected := original_collect(df)))
        return collected

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    df = scan_csv(spark, write_files(tmp_path, **files)).values()
    assert max(collect_sizes) == 2
    assert_rows_equal(df, [(str(n), "xy"[n % 2]) for n in range(30)])


def test_explicit_dialect_overrides_detection(spark, tmp_path):
    folder = write_files(tmp_path, one='a,b|c\né,2|5" disk\n'.encode())
    df = scan_csv(
        spark, folder, dialect=Dialect("|", "Latin-1", multiline=False)
    ).values()
    assert [row.asDict() for row in df.collect()] == [{"a_b": "Ã©,2", "c": '5" disk'}]
    for dialect in (
        Dialect("||"),
        Dialect(encoding="UTF-16"),
        Dialect(fallback="UTF-16"),
    ):
        with pytest.raises(JobError):
            scan_csv(spark, folder, dialect=dialect)


@pytest.mark.parametrize(
    ("content", "encoding", "message"),
    [
        (b"a,b\n\xe9,1\n", "UTF-8", "is not valid UTF-8"),
        (b"a,b\n\x81,1\n", "Windows-1252", "is not valid Windows-1252"),
        (b'a,b\n1,"2\n3,4\n', None, "leaves a quote open"),
        ("a,b\n1,2\n".encode("utf-16"), None, "is neither"),
        (b'"a"x,b\n1,2\n', None, "has a broken header"),
    ],
)
def test_unreadable_file_raises_error_with_file_name(
    spark, tmp_path, content, encoding, message
):
    with pytest.raises(SchemaError, match=f"bad.csv {message}"):
        scan_csv(
            spark,
            write_files(tmp_path, bad=content, good=b"a,b\n"),
            dialect=Dialect(None, encoding),
        )


def test_read_fails_on_corrupt_record_or_changed_split_boundaries(
    spark, tmp_path, configured
):
    scan = scan_csv(
        spark, write_files(tmp_path, bad=b"a,b\n" + b"1,2\n" * 400 + b"1,2,3\n")
    )
    with pytest.raises(Exception, match="bad.csv has a broken record: 1,2,3"):
        scan.values().collect()
    configured(SMALL_SPLIT_CONF)
    with pytest.raises(Exception, match="was split anew"):
        scan.values().collect()


def test_recode_folder_merges_schemas_and_writes_file_report(
    spark, tmp_path, store, out_dir
):
    latin1_content = 'NÚMERO;"OBS; NOTA"\r\n007;" são\r\n""x"""\r\n'.encode("latin-1")
    folder = write_files(
        tmp_path / "hand kept",
        old=latin1_content,
        new="EXTRA\tNÚMERO\nŁ\tNA\n".encode(),
        none=b"x",
    )
    df = recoding.recode_folder(spark, folder, out_dir)
    expected = [
        ("Ł", None, None, None, "tab", "UTF-8"),
        (None, "007", None, ' são\r\n"x"', "semicolon", "Latin-1"),
    ]
    assert_rows_equal(df, expected)
    export_dir = store.folder(recoding.RECODED_EXPORT)
    exported_rows = []
    for file in Path(export_dir).glob("*"):
        with file.open(newline="", encoding="utf-8") as lines:
            header, *records = csv.reader(lines)
        assert file.suffix == ".csv" and header[:4] == [
            "EXTRA",
            "NÚMERO",
            "x",
            "OBS; NOTA",
        ]
        exported_rows += records
    assert_rows_equal(
        exported_rows, [["NA" if v is None else v for v in row] for row in expected]
    )
    expected_report = [
        (f"file:{folder}/new.csv", "tab", "UTF-8", 1),
        (f"file:{folder}/none.csv", "comma", "UTF-8", 0),
        (f"file:{folder}/old.csv", "semicolon", "Latin-1", 1),
    ]
    assert_rows_equal(store.load(recoding.FILE_REPORT), expected_report)
    with pytest.raises(SchemaError, match="old.csv is not valid UTF-8"):
        recoding.recode_folder(spark, folder, out_dir, encoding="UTF-8")
    assert store.folder(recoding.RECODED_EXPORT) == export_dir


def test_quarantines_full_corrupt_records_until_file_is_fixed(
    spark, tmp_path, store, out_dir
):
    content = 'a;b\n1;2\nsão\n3;"x\ny";4\n"5"6;7\n8;"open\n9;"z"\n10;11\n'.encode(
        "latin-1"
    )
    folder = write_files(tmp_path / "in", kept=content)
    df = recoding.recode_folder(spark, folder, out_dir, quarantine=True)
    assert_rows_equal(df.select("a", "b"), [("1", "2"), ("10", "11")])
    corrupt_records = [
        ("too_few_fields", "são"),
        ("too_many_fields", '3;"x\ny";4'),
        ("quoting", '"5"6;7'),
        ("quoting", '8;"open\n9;"z"'),
    ]
    file_uri = f"file:{folder}/kept.csv"
    assert_rows_equal(
        store.load(recoding.CORRUPT_RECORDS_TABLE),
        [(file_uri, *record) for record in corrupt_records],
    )
    recoding.recode_folder(
        spark, write_files(tmp_path / "in", kept=b"a;b\n1;2\n"), out_dir
    )
    assert store.load(recoding.CORRUPT_RECORDS_TABLE).isEmpty()


def test_reports_and_skips_unreadable_files_while_recoding_valid_files(
    spark, tmp_path, store, out_dir, configured
):
    configured(SMALL_SPLIT_CONF)
    unreadable_files = {
        "open": (
            b"a,lost\n" + b"1,2\n" * 400 + b'3,"4\n' + b"5,6\n" * 400,
            "leaves a quote open",
        ),
        "wide": ("a,b\n1,2\n".encode("utf-16"), "is neither UTF-8 nor Latin-1 text"),
        "headless": (b'"a"x,b\n1,"2\n3"\n', "has a broken header"),
    }
    contents = {name: content for name, (content, _) in unreadable_files.items()}
    folder = write_files(tmp_path / "in", **contents)
    with pytest.raises(SchemaError, match="headless.csv has a broken header"):
        scan_csv(spark, folder, skip_refused=True)
    write_files(tmp_path / "in", good=b'a;b\n7;"x\ny"\n8;9\n')
    df = recoding.recode_folder(spark, folder, out_dir, quarantine=True)
    assert_rows_equal(
        df, [("7", "x\ny", "semicolon", "UTF-8"), ("8", "9", "semicolon", "UTF-8")]
    )
    expected_rejected = [
        (f"file:{folder}/{name}.csv", reason)
        for name, (_, reason) in unreadable_files.items()
    ]
    assert_rows_equal(store.load(recoding.REJECTED_FILES_TABLE), expected_rejected)
    assert store.load(recoding.FILE_REPORT).count() == 1
    assert store.load(recoding.CORRUPT_RECORDS_TABLE).isEmpty()


def test_windows_1252_fallback_applies_only_to_non_utf8_files(spark, tmp_path):
    cp1252_chars = bytes(range(0x80, 0x100)).decode("cp1252", "ignore")
    # The UTF-8 encoding of Á contains a byte that is undefined in Windows-1252.
    folder = write_files(
        tmp_path,
        old=f"nome\nD’ÁVILA\n{cp1252_chars}".encode("cp1252"),
        new="nome\nÁ’".encode(),
    )
    df = scan_csv(spark, folder, dialect=Dialect(fallback="Windows-1252")).rows()
    expected = [
        ("D’ÁVILA", "Windows-1252"),
        (cp1252_chars, "Windows-1252"),
        ("Á’", "UTF-8"),
    ]
    assert_rows_equal(df.select("nome", "_encoding"), expected)


def test_sep_directive_before_header_sets_separator_and_is_skipped(spark, tmp_path):
    folder = write_files(
        tmp_path,
        tied=b"sep=;\r\na;b,c\r\n1,5;2\r\n",
        marked=b'\xef\xbb\xbfsep=\t\n\na\tb,c\n"x\ny"\t3\n',
        late=b"a;b c\nsep=;\n",
        bare=b"sep=,\n",
    )
    scan = scan_csv(spark, folder)
    assert_rows_equal(scan.values(), [("1,5", "2"), ("x\ny", "3"), ("sep=", None)])
    assert_rows_equal(
        scan.files().select("separator", "n_records"), [(";", 1), ("\t", 1), (";", 1)]
    )


def test_import_download_assigns_row_ids_in_file_and_record_order(
    spark, tmp_path, out_dir, configured
):
    def make_extract(numbers):
        rows = [
            [*REGISTRY_COLUMNS, n, "two\nlines" if n % 20 == 3 else ""] for n in numbers
        ]
        return to_csv_bytes(
            [[*REGISTRY_COLUMNS, "n", "note"], *rows], ";", "\n", "UTF-8"
        )

    configured(SMALL_SPLIT_CONF)
    folder = write_files(
        tmp_path / "1309", a=make_extract(range(5)), c=make_extract(range(20, 60))
    )
    (tmp_path / "1309" / "b.csv.gz").write_bytes(
        gzip.compress(make_extract(range(5, 20)))
    )
    df = registry.import_download(spark, folder, out_dir, include="csv").orderBy(
        "row_id"
    )
    assert [int(row.n) for row in df.collect()] == list(range(60))


@pytest.mark.parametrize("n_rows", [0, 1, 1000])
def test_global_row_numbers_are_consecutive_across_range_partitions(spark, n_rows):
    df = spark.range(n_rows).selectExpr("nullif(id % 3, 0) AS rank", "-id AS row")
    sorted_rows = sorted(df.collect(), key=lambda row: (row.rank or 0, row.row))
    expected = [(*row, position) for position, row in enumerate(sorted_rows, start=1)]
    assert_rows_equal(with_global_row_number(df, ["rank", "row"], "position"), expected)
