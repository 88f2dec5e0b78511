"""Concurrent writer process for store tests: ``python -m tests.rival_writer FOLDER NAME``."""

import sys

from ballotlink.layouts import build_schema
from ballotlink.session import build_session
from ballotlink.sources.ranges import RangePartitionedTable
from ballotlink.sources.store import Store
from tests.support import make_df

TABLE = RangePartitionedTable("keyed", build_schema("k", "v"), "k")
N_ENTRIES = 25


def write(store: Store, writer_name: str) -> None:
    """Append numbered entries to the journal, one per transaction, then upsert a row."""

    def append_entry(txn: Store) -> None:
        entries = txn.load_json("journal")["entries"]
        txn.save_json({"entries": [*entries, [writer_name, entry_number]]}, "journal")

    for entry_number in range(N_ENTRIES):
        store.transact(append_entry, attempts=N_ENTRIES + 1)
    TABLE.merge(
        store, make_df(store.spark, "k string, v string", (writer_name, "merged"))
    )


if __name__ == "__main__":
    spark = build_session("rival", "local[1]", {"spark.sql.shuffle.partitions": "1"})
    own = Store(spark, sys.argv[1])
    own.load_json("journal")
    print("ready", flush=True)
    write(own, sys.argv[2])
