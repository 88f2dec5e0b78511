"""Tests for concurrent writers, transactions and version history in the snapshot store."""

import subprocess
import sys
from functools import partial
from pathlib import Path

import pytest

from ballotlink.errors import ConflictError
from ballotlink.session import run_concurrently
from ballotlink.sources.store import Store
from tests import rival_writer
from tests.support import assert_rows_equal, make_df


def add_one(store):
    store.save_json({"n": store.load_json("counter")["n"] + 1}, "counter")


def test_concurrent_writers_do_not_lose_updates(spark, store, out_dir):
    def run_writer(writer_store):
        for _ in range(4):
            writer_store.transact(add_one, attempts=20)

    store.save_json({"n": 0}, "counter")
    run_concurrently(
        spark, *[partial(run_writer, Store(spark, out_dir)) for _ in range(4)]
    )
    assert [
        version.load_json("counter")["n"] for version in store.history("counter")
    ] == [*range(16, -1, -1)]


def test_separate_applications_sharing_a_directory_do_not_lose_updates(
    spark, store, out_dir
):
    store.save_json({"entries": []}, "journal")
    rival_writer.TABLE.replace(
        store, make_df(spark, "k string, v string", ("old", "kept"))
    )
    command = [sys.executable, "-m", rival_writer.__name__, out_dir, "theirs"]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE
    ) as process:
        assert b"ready\n" in process.stdout
        rival_writer.write(store, "ours")
        assert process.wait(timeout=300) == 0
    expected_entries = [
        (name, n) for name in ("ours", "theirs") for n in range(rival_writer.N_ENTRIES)
    ]
    assert_rows_equal(store.load_json("journal")["entries"], expected_entries)
    expected_rows = [("old", "kept"), ("ours", "merged"), ("theirs", "merged")]
    assert_rows_equal(rival_writer.TABLE.read(store), expected_rows)


def test_transaction_is_isolated_and_atomic(store):
    def run_transaction(txn, should_fail):
        txn.save_json({}, "one")
        txn.transact(lambda nested_txn: nested_txn.save_json({}, "two"))
        assert txn.has("two") and not store.has("one")
        if should_fail:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        store.transact(partial(run_transaction, should_fail=True))
    assert not store.has("one") and not store.has("two")
    store.transact(partial(run_transaction, should_fail=False))
    assert next(store.history("one")).has("two")


@pytest.mark.parametrize(
    ("look", "conflicts"),
    [
        (lambda txn: txn.has("t", "new"), True),
        (lambda txn: txn.labels("t"), True),
        (lambda txn: txn.transact(lambda nested_txn: nested_txn.labels("t")), True),
        (lambda txn: txn.has("t", "other"), False),
    ],
)
def test_transaction_conflicts_only_when_its_read_set_changes(store, look, conflicts):
    def run_transaction(txn):
        look(txn)
        store.save_json({}, "t", "new")
        txn.save_json({}, "result")

    if conflicts:
        with pytest.raises(ConflictError, match="changed t"):
            store.transact(run_transaction, attempts=2)
    else:
        store.transact(run_transaction, attempts=1)
    assert store.has("result") != conflicts
