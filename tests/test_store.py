"""Tests for the snapshot store, input table reads and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, isnull, when

from ballotlink.errors import SchemaError, MissingInputError, DataQualityError
from ballotlink.layouts import build_schema
from ballotlink.operators.quality import require_unique
from ballotlink.sources.folders import materialize, get_shared_folder
from ballotlink.sources.tables import read_table
from tests.support import assert_rows_equal, make_df, table

ROWS = [
    ("0309", "a"),
    ("0309", None),
    ("1209", ""),
    ("a/b =%20*", "odd"),
    ("", "blank"),
]


@pytest.fixture
def rows(spark):
    return make_df(spark, "day string, v string", *ROWS)


def test_round_trip_preserves_string_labels_and_values(store, rows):
    assert_rows_equal(store.save_each(rows, "t", "day"), ROWS)
    assert store.labels("t") == sorted({day for day, _ in ROWS})
    for label in store.labels("t"):
        assert_rows_equal(
            store.load("t", label), [row for row in ROWS if row[0] == label]
        )


@pytest.mark.parametrize("label", ["1209", "a/b =%20*", ""])
def test_save_overwrites_only_the_given_label(spark, store, rows, label):
    store.save_each(rows, "t", "day")
    old_folder = store.folder("t", label)
    other_folder = store.folder("t", "0309")
    store.save(make_df(spark, "day string, v string", (label, "new")), "t", label)
    assert_rows_equal(store.load("t", label), [(label, "new")])
    assert store.folder("t", "0309") == other_folder
    assert store.superseded("t") == [old_folder]


def test_snapshot_can_be_overwritten_with_empty_dataframe(store, rows):
    store.save_each(rows, "t", "day")
    store.save(rows.limit(0), "t", "0309", parts=col("v"))
    store.save_each(rows.limit(0), "t", "day", ["1209"])
    assert store.load_many("t", ["0309", "1209"]).count() == 0


def test_load_reads_only_the_requested_partition(store, rows):
    store.save(rows, "t", "old")
    store.save(rows, "t", "new", parts=when(isnull("v"), "bad").otherwise("good"))
    bad_df = store.load("t", "new", part="bad")
    assert all("/snapshot=new/part=bad/" in file for file in bad_df.inputFiles())
    assert_rows_equal(bad_df, [("0309", None)])
    assert store.load("t", "new", part="other").count() == 0


def test_table_can_be_overwritten_from_its_own_data(store, rows):
    store.save(rows, "t")
    store.save(store.load("t").filter("day = '1209'"), "t")
    assert_rows_equal(store.load("t"), [("1209", "")])


def test_failed_check_keeps_existing_snapshot_and_adds_no_label(store, rows):
    store.save(rows.filter("day = '1209'"), "t", "old")
    for label in ("old", "new"):
        with pytest.raises(DataQualityError):
            store.save(
                rows,
                "t",
                label,
                check=lambda saved_df: require_unique(saved_df, "day", "t"),
            )
    assert store.labels("t") == ["old"]
    assert_rows_equal(store.load("t", "old"), [("1209", "")])


def test_load_errors_report_unknown_labels_and_missing_columns(store, rows):
    store.save(rows, "t", "0309")
    with pytest.raises(
        MissingInputError, match=r"no finished snapshot 309 .* \['0309'\]"
    ):
        store.load("t", "309")
    with pytest.raises(SchemaError, match="url is missing"):
        store.load("t", "0309", build_schema("v", "url"))


def test_read_table_raises_on_missing_table_or_schema_mismatch(spark, tmp_path):
    with pytest.raises(MissingInputError, match="input table parties not found"):
        read_table(spark, str(tmp_path), "parties")
    pq.write_table(pa.table({"party_id": [7]}), tmp_path / "parties.parquet")
    with pytest.raises(
        SchemaError, match="party is missing.*party_id is bigint, expected string"
    ):
        read_table(spark, str(tmp_path), "parties")


def test_read_table_preserves_leading_zeros_and_prunes_partitions(
    spark, tmp_path, capsys
):
    registry_df = table(
        spark, "registry", {"snapshot_label": "0309"}, {"snapshot_label": "1209"}
    )
    registry_df.write.partitionBy("snapshot_label").parquet(
        str(tmp_path / "registry.parquet")
    )
    loaded_df = read_table(spark, str(tmp_path), "registry")
    assert_rows_equal(loaded_df, registry_df.collect())
    loaded_df.filter("snapshot_label = '0309'").explain("formatted")
    assert "PartitionFilters: [isnotnull(snapshot_label" in capsys.readouterr().out


def test_materialize_writes_to_shared_folder(spark, rows):
    files = [
        Path(file.removeprefix("file://")) for file in materialize(rows).inputFiles()
    ]
    shared_dir = Path(get_shared_folder(spark).path.removeprefix("file:"))
    assert files and all(file.is_relative_to(shared_dir) for file in files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
