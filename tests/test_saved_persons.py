"""Tests for the precomputed persons table and its shuffle-free joins. All people are fictional."""

from hashlib import shake_128

import pytest

from ballotlink.layouts import PERSON_ID
from ballotlink.operators.joins import find_unreferenced_rows
from ballotlink.plans import (
    backlog,
    incremental,
    initial,
    maintenance,
    recovery,
    registry,
)
from ballotlink.sources.lineage import compute_content_hashes
from ballotlink.sources.store import Store
from ballotlink.sources.tables import read_table
from tests.support import assert_rows_equal, make_df, run_reference_sql, table
from tests.test_sifting import measure_shuffle_bytes
from tests.worked import listed


@pytest.fixture(scope="module")
def prepared(spark, small_data, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("persons") / "it's 100% here"))
    registry.registry_prepare(spark, small_data, store.root.path)
    return store


def get_operators_before_join(plan, scan_marker):
    """Return the plan operators above a scan, up to and including the first join it feeds."""
    lines = plan.splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    index, operators = (
        next(n for n, line in enumerate(lines) if scan_marker in line),
        [],
    )
    while "Join" not in lines[index]:
        index = max(n for n in range(index) if depths[n] < depths[index])
        operators.append(lines[index].lstrip(" :+-").split()[0])
    return operators


@pytest.mark.parametrize(
    "joined",
    [
        maintenance.with_registration,
        lambda df, persons_df: find_unreferenced_rows(persons_df, df, PERSON_ID),
    ],
)
def test_bucketed_persons_join_on_id_without_exchange(
    spark, small_data, prepared, configured, capsys, joined
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    delivered_df, registry_df = (
        read_table(spark, small_data, name) for name in ("delivered", "registry")
    )
    result_df = joined(
        delivered_df,
        Store(spark, prepared.root.path).load(registry.PERSONS_TABLE, "1309"),
    )
    result_df.explain()
    operators = get_operators_before_join(capsys.readouterr().out, "Bucketed: true")
    assert operators[-1] == "SortMergeJoin" and "Exchange" not in operators
    expected_df = joined(delivered_df, registry.persons_of(registry_df, "1309"))
    assert_rows_equal(result_df.select(*expected_df.columns), expected_df.collect())
    assert spark.sql("SHOW TABLES").isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        initial.initial_delivery,
        incremental.incremental_delivery,
        recovery.recovery_delivery,
        maintenance.revalidate_delivery,
    ],
)
def test_delivery_loads_saved_persons_without_recomputing(
    spark, small_data, prepared, monkeypatch, job
):
    monkeypatch.delattr(registry, "persons_of")
    monkeypatch.delattr(maintenance, "persons_of")
    monkeypatch.delattr(backlog, "entries_of")
    assert_rows_equal(
        job(spark, small_data, prepared.root.path),
        run_reference_sql(job.__name__, small_data),
    )


def test_only_changed_snapshots_are_invalidated_and_rebuilt(spark, store):
    def get_versions():
        return [
            store.version(registry.PERSONS_TABLE, label) for label in ("1209", "1309")
        ]

    rows = [listed("1", "ANA", day="1209"), listed("1", "ANA")]
    registry.prepare_persons(store, table(spark, "registry", *rows))
    old_versions = get_versions()
    changed_df = table(spark, "registry", listed("1", "ANA", status="INAPTO"), rows[0])
    assert registry.load_persons_if_current(store, changed_df, "1309") is None
    assert_rows_equal(
        registry.prepare_persons(store, changed_df).select("snapshot_label"), [["1209"]]
    )
    assert [old == new for old, new in zip(old_versions, get_versions())] == [
        True,
        False,
    ]
    assert registry.load_persons_if_current(store, changed_df, "1309").count() == 0


def test_person_rows_are_shuffled_once_and_hot_key_rows_are_not_shuffled(spark, store):
    names = [shake_128(str(n).encode()).hexdigest(500) for n in range(1400)]
    rows = [listed(str(min(n, 300)), name) for n, name in enumerate(names)]
    registry_df = table(spark, "registry", *rows, listed("0", "ANA"))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: registry.prepare_persons(store, registry_df)
    )
    saved_df = store.load(registry.PERSONS_TABLE, "1309")
    assert_rows_equal(saved_df.select("nm_candidato"), zip(names[1:300]))
    assert shuffle_bytes < 1.5 * sum(map(len, names[:300]))


def test_content_hash_ignores_only_row_order(spark):
    rows_by_case = {
        "base": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "moved": [(None, "a"), ("b", "c")],
        "emptied": [("a", ""), ("b", "c")],
        "repeated": [("a", None), *[("b", "c")] * 3],
        "none": [],
    }
    tables = {
        name: make_df(spark, "x string, y string", *rows)
        for name, rows in rows_by_case.items()
    }
    hashes = compute_content_hashes(tables)
    assert hashes["base"] == hashes["reordered"] and len(set(hashes.values())) == 5
