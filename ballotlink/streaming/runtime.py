"""Shared streaming utilities: file sources, checkpointing and idempotent sinks.

Each job has a ``start_...`` function that returns its running queries, and a function that reads
the table they maintain. When restarted on the same store, a job resumes from its checkpoint.
"""

import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ballotlink.layouts import TABLE_SCHEMAS
from ballotlink.operators.groups import keep_last
from ballotlink.sources.batch_files import decode_binary_files
from ballotlink.sources.folders import Location, make_file_writer
from ballotlink.sources.store import Store

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# State grows with the data, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Cap the micro-batch size to limit how much of a backlog is reprocessed after a failure.
MAX_BATCH_BYTES = 64 * 2**30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LANDED_FILE_PATTERN = r"/id(-?[0-9]+)(?:-([0-9a-f/]*)\.landed|\.wrapped)\z"
# Maximum length of a hex-encoded name that can be embedded in the landed file's name.
_MAX_NAME_HEX_DIGITS = 200
_QUERY_START_LOCK = threading.Lock()


def _build_stream_reader(spark: SparkSession) -> DataStreamReader:
    # Raise maxFileAge: by default Spark ignores files a week older than the newest one it has seen.
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge="36500d",
        maxBytesPerTrigger=MAX_BATCH_BYTES,
    )


def read_table_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    return _build_stream_reader(spark).schema(TABLE_SCHEMAS[table]).parquet(folder)


def read_json_stream(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream JSON Lines files from a folder."""
    return _build_stream_reader(spark).schema(schema).json(folder)


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row of ``file_id``, ``file_name`` and ``file_text`` as a file in a landing folder.

    Spark skips files whose names start with ``.`` or ``_``, and fails on some other names. Each file
    is therefore stored under its ID and hex-encoded name, which :func:`read_file_stream` decodes. A
    name too long for a path is written as the first line of the file instead. Writes are atomic and
    idempotent.
    """
    write_file = make_file_writer(Location(files.sparkSession, folder))

    def write_partition(rows: Iterable[Row]) -> None:
        for file_id, name, text in rows:
            name_hex = name.encode().hex()
            if len(name_hex) <= _MAX_NAME_HEX_DIGITS:
                write_file(f"id{file_id}-{name_hex}.landed", [text.encode()])
            else:
                write_file(f"id{file_id}.wrapped", [f"{name_hex}\n{text}".encode()])

    files.select("file_id", "file_name", "file_text").foreachPartition(write_partition)


def read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the ID, name and text of each file that arrives in a folder.

    A file that was not written by :func:`land_files` keeps its own name and has a null ID.
    """
    binary_files = _build_stream_reader(spark).load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA
    )
    file_id, name_hex = (
        regexp_extract("path", _LANDED_FILE_PATTERN, group) for group in (1, 2)
    )
    has_name_header = col("path").endswith(".wrapped") & (file_id != "")
    text = col("file_text")
    name_hex = when(has_name_header, substring_index(text, "\n", 1)).otherwise(name_hex)
    original_name = unhex(replace(name_hex, lit("/"))).cast("string")
    return decode_binary_files(binary_files).withColumns(
        {
            "file_id": file_id.try_cast("long"),
            "file_name": when(file_id != "", original_name).otherwise(col("file_name")),
            "file_text": when(
                has_name_header, substr(text, length(name_hex) + 2)
            ).otherwise(text),
        }
    )


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _start(
    writer: DataStreamWriter, store: Store, name: str, trigger: Trigger
) -> StreamingQuery:
    """Start a checkpointed query, using ``STATE_STORE_CONF`` for keys the session has not set.

    The query copies the session config at startup, so those keys can be unset again afterwards.
    """
    checkpoint_dir = store.root / "progress" / name
    conf = store.spark.conf
    with _QUERY_START_LOCK:
        unset_keys = [key for key in STATE_STORE_CONF if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, STATE_STORE_CONF[key])
            return (
                writer.option("checkpointLocation", checkpoint_dir.path)
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                conf.unset(key)


def append_stream_to_table(
    stream: DataFrame, store: Store, table: str, trigger: Trigger, *partition_cols: str
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, partitioned by ``partition_cols``."""
    writer = stream.writeStream.format("parquet").option(
        "path", (store.root / table).path
    )
    return _start(writer.partitionBy(*partition_cols), store, table, trigger)


def read_appended_table(store: Store, table: str, schema: StructType) -> DataFrame:
    """Return the committed rows of a table written by :func:`append_stream_to_table`."""
    return (
        store.spark.read.schema(schema)
        .parquet((store.root / table).path)
        .select(*schema.names)
    )


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    trigger: Trigger,
    batch_handler: Callable[[DataFrame, str], Any],
) -> StreamingQuery:
    """Call ``batch_handler`` with each micro-batch of new or updated rows and its label.

    The label is the zero-padded batch ID, so labels sort in arrival order. A batch replayed after a
    restart has the same label, which makes saving it under that label idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, f"{batch_id:012d}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(writer, store, name, trigger)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the latest row per key, as sorted by ``order``.

    An upsert writes only its own rows, so its cost scales with the batch rather than the table.
    Every ``compact_every`` batches the changes are compacted into a new base to keep reads cheap.
    """

    name: str
    schema: StructType
    keys: Sequence[str]
    order: Sequence[str]
    compact_every: int = 50

    def seed(self, store: Store, df: DataFrame) -> None:
        """Write the table's initial rows, unless it already has a base."""
        if not store.labels(f"{self.name}/base"):
            store.save(df.to(self.schema), f"{self.name}/base", "0")

    def upsert(self, store: Store, batch_df: DataFrame, batch_label: str) -> None:
        """Upsert a micro-batch from :func:`start_foreach_batch`, compacting the table when due."""
        store.save(batch_df.to(self.schema), f"{self.name}/changes", batch_label)
        if (int(batch_label) + 1) % self.compact_every == 0:
            store.save(self.read(store), f"{self.name}/base", batch_label)

    def read(self, store: Store) -> DataFrame:
        """Return the current rows by merging the latest base with all subsequent changes."""
        base_table = f"{self.name}/base"
        changes_table = f"{self.name}/changes"
        latest_base = store.labels(base_table)[-1:]
        uncompacted_labels = [
            label for label in store.labels(changes_table) if [label] > latest_base
        ]
        df = store.load_many(base_table, latest_base, self.schema)
        df = df.union(store.load_many(changes_table, uncompacted_labels, self.schema))
        return keep_last(df, self.keys, self.order)
