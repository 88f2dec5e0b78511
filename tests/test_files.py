"""Tests for CSV and JSON Lines I/O and drop folder ingestion. All data is synthetic."""

import json
import os
from pathlib import Path

import pytest

from ballotlink.errors import JobError, SchemaError, MissingInputError, DataQualityError
from ballotlink.layouts import REGISTRY_COLUMNS, TABLE_SCHEMAS, build_schema
from ballotlink.plans import publishing
from ballotlink.plans.intake import batch_file_ingest
from ballotlink.plans.registry import import_download, import_extracts
from ballotlink.sources import text_files
from ballotlink.sources.importing import read_table_from_csv, read_drop_folder
from ballotlink.sources.tables import read_table
from tests.support import assert_rows_equal, make_df, write_tables

EDGE_CASE_VALUES = [
    "007",
    "ação",
    "á",
    " x\t",
    '"',
    '",',
    "\\",
    '\\"',
    "a,b;c",
    "a\nb",
    "a\r\nb\r",
    "#",
]
HEADER = ";".join(TABLE_SCHEMAS["registry"].names).upper()


def write_files(folder, **files):
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / ".".join(name.rsplit("_", 1))).write_bytes(text.encode())
    return str(folder)


def make_registry_csv(row_id, label):
    return f"{HEADER}\r\n{row_id};{label};00123;10;JOÃO;NA;;SENADOR;P;APTO\r\n"


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_round_trip_preserves_values_except_null_markers(spark, store, separator):
    df = make_df(
        spark,
        "a string, b string",
        *[(v, v) for v in [*EDGE_CASE_VALUES, None, "", "NA"]],
    )
    round_trip_df = publishing.publish_csv(store, df, separator)
    assert_rows_equal(
        round_trip_df, [(v, v) for v in [*EDGE_CASE_VALUES, None, None, None]]
    )


def read_exported_bytes(store):
    files = Path(store.folder(publishing.CSV_EXPORTS[";"])).glob("*.csv")
    return [file.read_bytes() for file in files]


def test_csv_export_writes_only_null_as_unquoted_na_and_always_has_header(spark, store):
    df = make_df(
        spark, "n long, a string", (1, None), (2, "NA"), (3, ""), (None, 'é";\n')
    )
    publishing.publish_csv(store, df.coalesce(1), ";")
    assert read_exported_bytes(store) == [
        '"n";"a"\n1;NA\n2;"NA"\n3;""\nNA;"é"";\n"\n'.encode()
    ]
    publishing.publish_csv(store, df, ";")
    assert all(
        content.startswith(b'"n";"a"\n') for content in read_exported_bytes(store)
    )
    publishing.publish_csv(store, df.limit(0), ";")
    assert read_exported_bytes(store) == [b'"n";"a"\n']


def test_records_round_trip_distinguishes_null_empty_string_and_na(spark, out_dir):
    records = [
        (value, value) for value in [*EDGE_CASE_VALUES, None, "", "NA", '""x' * 50_000]
    ]
    text_files.write_records(make_df(spark, "a string, b string", *records), out_dir)
    assert_rows_equal(
        text_files.read_records(spark, out_dir, build_schema("a", "b")).select(
            "a", "b"
        ),
        records,
    )


def test_tasks_name_part_files_without_driver_side_rename(spark, out_dir, monkeypatch):
    for method_name in ("find", "move_to"):
        monkeypatch.delattr(text_files.Location, method_name)
    text_files.write_records(spark.range(30_000, numPartitions=2), out_dir)
    lines_by_file = {
        file.name: file.read_text().split() for file in Path(out_dir).iterdir()
    }
    expected_parts = [
        ['"id"', *map(str, range(start, start + 15_000))] for start in (0, 15_000)
    ]
    assert lines_by_file == {
        "part-000000.csv": expected_parts[0],
        "part-000001.csv": expected_parts[1],
    }
    with pytest.raises(JobError, match="exists already"):
        text_files.write_records(spark.range(1), out_dir)


def test_json_round_trip_is_lossless_and_writes_explicit_nulls(spark, store):
    records = [(v, None) for v in [*EDGE_CASE_VALUES, None, "", "NA"]]
    round_trip_df = publishing.publish_json(
        store, make_df(spark, "a string, b string", *records)
    )
    assert_rows_equal(round_trip_df, records)
    files = Path(store.folder(publishing.JSON_EXPORT)).glob("*.json")
    json_records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert_rows_equal([(record["a"], record["b"]) for record in json_records], records)


def test_failed_round_trip_validation_keeps_previous_export(spark, store, monkeypatch):
    df = make_df(spark, "a string", "x", "y")
    publishing.publish_json(store, df)
    previous_export_dir = store.folder(publishing.JSON_EXPORT)
    monkeypatch.setattr(
        publishing, "write_json", lambda df, path: df.limit(1).write.json(path)
    )
    with pytest.raises(DataQualityError, match="1 rows lost"):
        publishing.publish_json(store, df)
    assert store.folder(publishing.JSON_EXPORT) == previous_export_dir


@pytest.mark.parametrize(
    "text", ['a;b;c\r\n"007";NA;\r\n', '\ufeff"a","b","c"\n007,"NA",""']
)
def test_read_csv_detects_separator_and_keeps_values_as_strings(spark, tmp_path, text):
    df = text_files.read_csv(spark, write_files(tmp_path, one_csv=text))
    assert [row.asDict() for row in df.collect()] == [
        {"a": "007", "b": None, "c": None}
    ]


def test_extracts_are_filtered_by_file_name_and_saved_per_label(
    spark, tmp_path, store, out_dir
):
    folder = write_files(
        tmp_path / "download",
        a_csv=make_registry_csv(1, "0309"),
        zz_csv=make_registry_csv(2, "1209"),
        ZZ_csv="discarded\nfile",
        b_CSV=make_registry_csv(3, "1309"),
        note_txt="hello",
    )
    df = import_extracts(spark, folder, out_dir)
    expected_values = ("00123", "10", "JOÃO", None, None, "SENADOR", "P", "APTO")
    assert df.schema == TABLE_SCHEMAS["registry"]
    assert_rows_equal(
        df, [(1, "0309", *expected_values), (2, "1209", *expected_values)]
    )
    assert store.labels("registry") == ["0309", "1209"]
    assert_rows_equal(read_table(spark, out_dir, "registry"), df.collect())
    assert (
        import_extracts(spark, folder, include="CSV", exclude=None).first().row_id == 3
    )
    with pytest.raises(MissingInputError):
        import_extracts(spark, folder, include="nothing")


def test_large_extract_is_read_in_parallel_even_with_multiline_values(
    spark, tmp_path, configured
):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [HEADER, *[f"{n};0309;1;2;NAME;B;S;SENADOR;P;APTO" for n in range(100)]]
    single_line_dir = write_files(tmp_path / "0309", a_csv="\n".join(lines))
    for df in (
        import_extracts(spark, single_line_dir),
        import_download(spark, single_line_dir),
    ):
        assert df.count() == 100 and len(df.inputFiles()) > 3
    multiline_dir = write_files(
        tmp_path / "1209", a_csv="\n".join(lines).replace("NAME", '"A\nB"')
    )
    for df in (
        import_extracts(spark, multiline_dir),
        import_download(spark, multiline_dir),
    ):
        assert_rows_equal(df.select("nm_candidato"), [["A\nB"]] * 100)


def test_import_download_unions_by_column_name_and_labels_by_folder(
    spark, tmp_path, out_dir
):
    registry_header = [name.upper() for name in REGISTRY_COLUMNS]
    download_dir = tmp_path / "down load"
    download_dir.mkdir()
    write_files(
        download_dir / "0309",
        a_csv=",".join(registry_header) + '\r\n007,1," A;\nB",NA,,,,\r\n',
        ZZ_csv="x\ny",
    )
    reversed_header = "\ufeff" + ";".join(["ANO ELEIÇÃO", *registry_header[::-1]])
    write_files(
        download_dir / "day=1209",
        **{"b [1]_csv": f"{reversed_header}\n2026;;;;;;C,D;2;008\n"},
    )
    df = import_download(spark, str(download_dir), out_dir)
    actual_df = df.select(
        "snapshot_label", "nr_cpf_candidato", "nm_candidato", "ano_eleicao"
    )
    assert_rows_equal(
        actual_df, [("0309", "007", " A;\nB", None), ("1209", "008", "C,D", "2026")]
    )
    import_download(spark, str(download_dir), out_dir, include="^a")
    assert (
        read_table(spark, out_dir, "registry").select("row_id").distinct().count() == 2
    )
    with pytest.raises(SchemaError, match="ZZ.csv lacks the columns"):
        import_download(spark, str(download_dir), exclude=None)


def test_read_csv_folder_rejects_mismatched_headers(spark, tmp_path):
    folder = write_files(tmp_path, big_csv="A,B\n1,2\n3,4\n", swapped_csv="B,A\n2,1\n")
    with pytest.raises(Exception, match="swapped.csv"):
        text_files.read_csv_folder(
            spark, folder, build_schema("a", "b"), "csv"
        ).collect()
    with pytest.raises(SchemaError, match="expected"):
        text_files.read_csv_folder(spark, folder, build_schema("a", "b"), "swapped")


def test_imported_row_ids_follow_file_order_across_splits(spark, tmp_path, configured):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    column_names = [
        name
        for name in TABLE_SCHEMAS["legacy_profiles"].names
        if name not in ("row_id", "url")
    ]

    def make_csv(numbers):
        lines = [",".join([str(number), *column_names, "x"]) for number in numbers]
        return "\n".join([",".join(["URL", *column_names, "extra"]), *lines])

    folder = write_files(
        tmp_path,
        a_csv=make_csv(range(3)),
        b_csv=make_csv(range(3, 60)),
        c_csv=make_csv([60]),
    )
    df = read_table_from_csv(spark, folder, "legacy_profiles")
    assert df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in TABLE_SCHEMAS["legacy_profiles"]
    ]
    url_by_row_id = dict(df.select("row_id", "url").collect())
    assert [int(url_by_row_id[row_id]) for row_id in sorted(url_by_row_id)] == list(
        range(61)
    )
    with pytest.raises(SchemaError, match="snapshot_label"):
        read_table_from_csv(spark, folder, "registry")


def test_drop_folder_assigns_file_ids_by_modification_time(spark, tmp_path):
    folder = write_files(tmp_path, a_csv="é\r\n", b_csv="b")
    os.utime(tmp_path / "b.csv", (0, 86400))
    files = read_drop_folder(spark, folder)
    assert_rows_equal(
        files.drop("modified_at"), [(1, "b.csv", "b"), (2, "a.csv", "é\r\n")]
    )
    assert (
        files.filter("file_id = 1").first().modified_at.isoformat()
        == "1970-01-02T00:00:00"
    )


def test_batch_ingest_reports_malformed_lines_and_skipped_files(
    spark, tmp_path, store, out_dir
):
    long_name = 'x""' * 20_000
    contents = {
        "good.csv": f'\ufeff\nurl;figure_id;figure_name\r\n\r\nu;007;"{long_name}"\nu;1\nu;2;a"b\n',
        "short.csv": "url,figure_id\nu,1",
        "blank.csv": "\r\n",
        "ZZ.csv": "url,figure_id,figure_name\nu,1,n",
    }
    files = [{"file_name": name, "file_text": text} for name, text in contents.items()]
    data_dir = write_tables(tmp_path / "data", {"batch_files": files})
    df = batch_file_ingest(spark, data_dir, out_dir)
    accepted_df = df.select(
        "record_no", "separator", "figure_id", "figure_name", "party"
    )
    assert_rows_equal(accepted_df, [(1, ";", "007", 'x"' * 20_000, None)])
    rejected_df = store.load("batch_lines", part="rejected")
    assert_rows_equal(
        rejected_df.select("file_name", "record_no", "rejected_line"),
        [("good.csv", 2, "u;1"), ("good.csv", 3, 'u;2;a"b')],
    )
    expected_skipped = [
        (2, "short.csv", "bad_header"),
        (3, "blank.csv", "empty"),
        (4, "ZZ.csv", "excluded"),
    ]
    assert_rows_equal(store.load("skipped_files"), expected_skipped)
