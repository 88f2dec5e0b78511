"""Tests for copy-on-write merges, using dictionary merges as the reference."""

from itertools import pairwise

import pytest

from ballotlink.errors import DataQualityError
from ballotlink.layouts import build_schema
from ballotlink.plans.maintenance import delivery_upsert
from ballotlink.sources.ranges import RangePartitionedTable
from ballotlink.sources.store import Store
from tests.support import assert_rows_equal, make_df, write_tables
from tests.worked import listed, row

TABLE = RangePartitionedTable("keyed", build_schema("v", "k"), "k", file_rows=50)
ROWS = {f"{n:04d}": str(n) for n in range(1000, 3000, 2)}


def make_key_value_df(spark, values):
    return make_df(spark, "k string, v string", *values.items()).coalesce(2)


@pytest.fixture
def filled(spark, store):
    TABLE.replace(store, make_key_value_df(spark, ROWS))
    return store


def assert_table_contents(store, expected):
    assert_rows_equal(TABLE.read(store).select("k", "v"), expected.items())
    files = TABLE.files(store)
    assert all(previous.high < current.low for previous, current in pairwise(files))
    assert [f.n_rows for f in files] == [
        sum(f.low <= k <= f.high for k in expected) for f in files
    ]


def test_merge_rewrites_only_affected_files_and_is_idempotent(spark, filled):
    files_before = TABLE.files(filled)
    corrections = {f"{n}": None for n in range(1001, 1009)} | {
        "": "least",
        "é": "greatest",
    }
    upserts_df = make_key_value_df(spark, corrections | {"2500": ROWS["2500"]})
    deletes_df = make_df(spark, "k string", files_before[7].low, "2001")
    assert TABLE.merge(filled, upserts_df, deletes_df) == (11, 17, 3, 3)
    expected = {
        k: v for k, v in (ROWS | corrections).items() if k != files_before[7].low
    }
    assert_table_contents(filled, expected)
    assert set(files_before) - set(TABLE.files(filled)) == {
        files_before[0],
        files_before[7],
        files_before[-1],
    }

    version = filled.version(TABLE.name)
    assert TABLE.merge(filled, upserts_df, deletes_df) == (0, 20, 0, 0)
    assert filled.version(TABLE.name) == version
    assert (
        len(TABLE.look_up(filled, make_df(spark, "k string", "2500")).inputFiles()) == 1
    )
    assert_table_contents(list(filled.history(TABLE.name))[-1], ROWS)


def test_merge_splits_oversized_ranges_and_drops_empty_ranges(spark, filled):
    inserts = {f"2001-{n}": "new" for n in range(500)}
    first_file = TABLE.files(filled)[0]
    deletes = {k: v for k, v in ROWS.items() if k <= first_file.high}
    TABLE.merge(
        filled, make_key_value_df(spark, inserts), make_key_value_df(spark, deletes)
    )
    assert_table_contents(
        filled, {k: v for k, v in (ROWS | inserts).items() if k not in deletes}
    )
    assert max(file.n_rows for file in TABLE.files(filled)) <= 2 * TABLE.file_rows


def test_concurrent_merges_do_not_lose_updates(spark, filled, out_dir):
    attempts = []

    def merge_with_conflict(view):
        attempts.append(TABLE.merge(view, make_key_value_df(spark, {"1000": "slow"})))
        if len(attempts) == 1:
            TABLE.merge(
                Store(spark, out_dir), make_key_value_df(spark, {"1002": "fast"})
            )

    filled.transact(merge_with_conflict)
    assert len(attempts) == 2
    assert_table_contents(filled, ROWS | {"1000": "slow", "1002": "fast"})


def test_compaction_combines_only_adjacent_small_files_and_retries_on_conflict(
    spark, filled, out_dir
):
    files_before, attempts = TABLE.files(filled), []
    deletes = {
        k: v
        for k, v in ROWS.items()
        if any(f.low < k < f.high for f in files_before[3:7])
    }
    TABLE.merge(filled, make_key_value_df(spark, {}), make_key_value_df(spark, deletes))
    small_files = TABLE.files(filled)[3:7]
    small_file_table = RangePartitionedTable(
        TABLE.name, TABLE.schema, TABLE.key, file_rows=20
    )

    def compact_with_conflict(view):
        attempts.append(small_file_table.compact(view))
        if len(attempts) == 1:
            TABLE.merge(
                Store(spark, out_dir), make_key_value_df(spark, {"1000": "fast"})
            )

    filled.transact(compact_with_conflict)
    assert attempts == [(0, 16, 4, 1)] * 2 and small_file_table.compact(filled) == (
        0,
        17,
        0,
        0,
    )
    assert_table_contents(
        filled, {k: v for k, v in ROWS.items() if k not in deletes} | {"1000": "fast"}
    )
    replaced_paths = sorted(
        file.path for file in [files_before[0], *files_before[3:7], *small_files]
    )
    assert TABLE.superseded(filled) == [
        f"{out_dir}/keyed/{path}" for path in replaced_paths
    ]


def test_upsert_compacts_small_files_after_deletes(spark, tmp_path, store, out_dir):
    delivered = [row("Ana", person_id=f"{number:02d}") for number in range(12)]
    tables = {
        "delivered": delivered,
        "registry": [listed("00", "ANA"), listed("11", "BIA")],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    result_df = delivery_upsert(spark, data_dir, out_dir, file_rows=4, compact=True)
    assert result_df.count() == 2 and len(result_df.inputFiles()) == 1
    assert store.load_json("reports/compaction")["files_replaced"] == 2


def test_merge_into_empty_table_inserts_rows_and_rejects_null_or_duplicate_keys(
    spark, store
):
    TABLE.replace(store, make_key_value_df(spark, {}))
    single_row_df = make_key_value_df(spark, {"a": "1"})
    for upserts_df, deletes_df in [
        (single_row_df, single_row_df),
        (make_key_value_df(spark, {None: "1", "b": "2"}), None),
    ]:
        with pytest.raises(DataQualityError, match="one row per k"):
            TABLE.merge(store, upserts_df, deletes_df)
    TABLE.merge(store, single_row_df)
    assert_table_contents(store, {"a": "1"})
