"""Versioned storage for job output: labelled snapshots of tables, exports and reports.

Every save writes a new version folder and then publishes it with a commit::

    <root>/<table>/v-<random>/snapshot=1209/part-*.parquet
    <root>/_log/0000000007/commit.json

As a result, saving a label again overwrites only that label, partial writes are never visible, and
a table can be rebuilt from its own previous version. :meth:`Store.transact` publishes
several saves in one commit and prevents lost updates between concurrent writers. Nothing is
deleted: :meth:`Store.history` reads earlier versions, and :meth:`Store.superseded`
lists their folders.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from copy import copy
from itertools import count, islice
from typing import Any, Self, TypeVar
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ballotlink.errors import ConflictError, MissingInputError
from ballotlink.layouts import validate_schema
from ballotlink.operators.columns import conform_to_template, create_literal_df
from ballotlink.session import get_shuffle_partitions
from ballotlink.sources.buckets import read_buckets, write_buckets
from ballotlink.sources.commits import CommitLog, Draft, Version
from ballotlink.sources.folders import Location, get_unique_path

log = logging.getLogger(__name__)

CURRENT = "current"
MAX_ATTEMPTS = 8

Result = TypeVar("Result")

_SNAPSHOT_COLUMN = "snapshot"
_PART = "part"
# Spark's folder name for a partition value that is null or empty.
_EMPTY_LABEL = "__HIVE_DEFAULT_PARTITION__"


def _label_to_folder_name(label: str) -> str:
    return f"{_SNAPSHOT_COLUMN}={quote(label, safe='') or _EMPTY_LABEL}"


def _folder_name_to_label(folder_name: str) -> str:
    value = folder_name.removeprefix(f"{_SNAPSHOT_COLUMN}=")
    return "" if value == _EMPTY_LABEL else unquote(value)


def _generate_version_id() -> str:
    return f"v-{uuid.uuid4().hex}"


class Store:
    """Snapshots under ``root``; without a root, under a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root) if root else get_unique_path(spark, "run")
        self._log: CommitLog | Draft = CommitLog(self.root / "_log")

    def transact(
        self, func: Callable[[Self], Result], attempts: int = MAX_ATTEMPTS
    ) -> Result:
        """Run ``func`` on an isolated view of the store and commit its writes atomically.

        If a concurrent writer replaces a snapshot that ``func`` read, it is retried against the
        new state. It must therefore read the store only through the view it receives.
        """
        for attempt in count(1):
            txn = Draft(self._log)
            result = func(self._viewed_through(txn))
            try:
                txn.publish()
                return result
            except ConflictError as conflict:
                if attempt >= attempts:
                    raise
                log.warning("%s; starting again", conflict)

    def save(
        self,
        rows: DataFrame,
        table: str,
        label: str = CURRENT,
        *,
        parts: Column | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Save one snapshot and return it as read back from storage.

        ``parts`` gives each row's partition, so several outputs can be written in one pass.
        ``check`` validates the written rows before the commit; if it raises, the previous snapshot
        remains current.
        """

        def write(folder: str) -> None:
            if parts is None:
                rows.write.parquet(folder)
            else:
                rows.withColumn(_PART, parts).write.partitionBy(_PART).parquet(folder)
            if check:
                check(self._read([folder], rows.schema))

        return self._read([self.export(table, label, write, rows.schema)], rows.schema)

    def save_each(
        self,
        rows: DataFrame,
        table: str,
        label_column: str,
        labels: Iterable[str] = (),
        *,
        bucketed_by: str | None = None,
    ) -> DataFrame:
        """Save one snapshot per distinct value of ``label_column``, in one pass and one commit.

        Any of ``labels`` with no rows is saved as an empty snapshot. With ``bucketed_by``, a loaded
        snapshot needs no shuffle for an equi-join on that column.
        """
        version_id = _generate_version_id()
        folder = self.root / table / version_id
        n_buckets = bucketed_by and get_shuffle_partitions(self.spark)
        labelled_df = rows.withColumn(_SNAPSHOT_COLUMN, col(label_column))
        if bucketed_by:
            write_buckets(labelled_df, folder, bucketed_by, n_buckets, _SNAPSHOT_COLUMN)
        else:
            labelled_df.write.partitionBy(_SNAPSHOT_COLUMN).parquet(folder.path)
        partitions = {
            _folder_name_to_label(subdir): subdir
            for subdir in folder.find(f"{_SNAPSHOT_COLUMN}=*")
        }
        for label in set(labels) - partitions.keys():
            partitions[label] = _label_to_folder_name(label)
            (folder / partitions[label]).make_folder()
        metadata = rows.schema.json(), bucketed_by, n_buckets
        self._commit(
            table,
            {
                label: Version(f"{version_id}/{subdir}", *metadata)
                for label, subdir in partitions.items()
            },
        )
        return self._read([folder.path], rows.schema)

    def export(
        self,
        table: str,
        label: str,
        write: Callable[[str], None],
        schema: StructType | None = None,
    ) -> str:
        """Call ``write`` with a new folder path and, if it succeeds, commit it as the snapshot."""
        relative_path = f"{_generate_version_id()}/{_label_to_folder_name(label)}"
        folder = self.root / table / relative_path
        write(folder.path)
        self._commit(
            table, {label: Version(relative_path, (schema or StructType()).json())}
        )
        return folder.path

    def save_json(
        self, document: Mapping[str, Any], name: str, label: str = CURRENT
    ) -> None:
        """Save a small JSON document, such as job metrics or model weights."""
        content = json.dumps(dict(document), ensure_ascii=False).encode()
        self.export(name, label, lambda folder: self._document(folder).fill(content))

    def load_json(self, name: str, label: str = CURRENT) -> dict[str, Any]:
        """Load the latest JSON document saved under this name and label."""
        return json.loads(self._document(self.folder(name, label)).read_text())

    def report(
        self, name: str, metrics: Mapping[str, Any], label: str = CURRENT
    ) -> None:
        """Log a job's metrics and save them under ``reports/<name>``."""
        log.info("%s (%s): %s", name, label, metrics)
        self.save_json(metrics, f"reports/{name}", label)

    def load(
        self,
        table: str,
        label: str = CURRENT,
        schema: StructType | None = None,
        *,
        part: str | None = None,
    ) -> DataFrame:
        """Load one snapshot, or one of its partitions, without scanning any other files."""
        return self.load_many(table, [label], schema, part=part)

    def load_many(
        self,
        table: str,
        labels: Iterable[str],
        schema: StructType | None = None,
        *,
        part: str | None = None,
    ) -> DataFrame:
        """Load several snapshots in one scan. ``schema`` defaults to that of the first snapshot."""
        versions = [self._find(table, label) for label in labels]
        if versions:
            saved_schema = StructType.fromJson(json.loads(versions[0].schema))
            schema = schema or saved_schema
            validate_schema(saved_schema, schema, f"the saved table {table}")
        elif schema is None:
            raise MissingInputError(f"{table} has no snapshot in {self.root.path}")
        folders = [self.root / table / version.name for version in versions]
        if part is not None:
            folders = filter(
                Location.exists, [folder / f"{_PART}={part}" for folder in folders]
            )
        elif len(versions) == 1 and versions[0].bucket_key:
            df = read_buckets(
                folders[0], saved_schema, versions[0].bucket_key, versions[0].n_buckets
            )
            return conform_to_template(df, schema.names)
        return self._read([folder.path for folder in folders], schema)

    def has(self, table: str, label: str = CURRENT) -> bool:
        """Return whether a committed snapshot exists for the label."""
        return self._log.look_up((table, label)) is not None

    def labels(self, table: str) -> list[str]:
        """Return the labels of a table's committed snapshots, sorted lexicographically."""
        return sorted(self._log.look_up((table, None)))

    def folder(self, table: str, label: str = CURRENT) -> str:
        """Return the folder path of a snapshot or export."""
        return (self.root / table / self._find(table, label).name).path

    def version(self, table: str, label: str = CURRENT) -> str:
        """Return the snapshot's version ID, which changes on every save."""
        return self._find(table, label).name.partition("/")[0]

    def history(self, table: str, label: str = CURRENT) -> Iterator[Self]:
        """Yield a view of the whole store as of each committed snapshot version, newest first."""
        version = CommitLog(self.root / "_log").look_up((table, label))
        commit = version and version.commit
        while commit:
            as_of_log = CommitLog(self.root / "_log", up_to=commit)
            yield self._viewed_through(as_of_log)
            commit = as_of_log.look_up((table, label)).replaces

    def superseded(self, table: str) -> list[str]:
        """List the folders of snapshots that a later save has replaced."""
        return [
            view.folder(table, label)
            for label in self.labels(table)
            for view in islice(self.history(table, label), 1, None)
        ]

    def _viewed_through(self, commit_log: CommitLog | Draft) -> Self:
        view = copy(self)
        view._log = commit_log
        return view

    def _document(self, folder: str) -> Location:
        return Location(self.spark, folder) / "document.json"

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _commit(self, table: str, versions: Mapping[str, Version]) -> None:
        if versions:
            self._log.append({table: versions}, {})
            log.info("saved %s (%s)", table, ", ".join(versions))

    def _find(self, table: str, label: str) -> Version:
        if version := self._log.look_up((table, label)):
            return version
        raise MissingInputError(
            f"{table} has no finished snapshot {label} in {self.root.path}; "
            f"it has {self.labels(table)}"
        )
