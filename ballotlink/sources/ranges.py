"""A range-partitioned table with a unique key and copy-on-write merges.

Each file holds one key range, and a manifest lists the files with their ranges. A merge finds the
files that contain its keys, writes updated copies, and commits a manifest that lists those copies
along with the untouched files. Its cost therefore scales with the changes rather than the table
size, and no merge-on-read is needed. The manifest has one entry per file, like the file listing
that Spark builds to plan any scan.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ballotlink.errors import DataQualityError
from ballotlink.operators.columns import (
    conform_to_template,
    create_literal_df,
    union_by_name,
)
from ballotlink.sources.folders import materialize
from ballotlink.sources.store import Store


class DataFile(NamedTuple):
    """A manifest entry. The path is relative to the table's folder."""

    path: str
    low: str | int
    high: str | int
    n_rows: int


class MergeResult(NamedTuple):
    """Row and file counts from a merge or compaction."""

    rows_changed: int
    files_kept: int
    files_replaced: int
    files_written: int


@dataclass(frozen=True)
class RangePartitionedTable:
    """A table with a string or integer key, stored in files of about ``file_rows`` rows."""

    name: str
    schema: StructType
    key: str
    file_rows: int = 500_000

    def files(self, store: Store) -> list[DataFile]:
        """Return the manifest entries in key order."""
        return [DataFile(*entry) for entry in store.load_json(self.name)["files"]]

    def read(self, store: Store) -> DataFrame:
        """Read the full table."""
        return self._read(store, self.files(store))

    def look_up(self, store: Store, keys: DataFrame) -> DataFrame:
        """Return the rows for the given keys, skipping files that cannot contain them."""
        files, keys = self.files(store), keys.select(self.key)
        candidates = [
            files[idx] for idx in self._per_range(files, keys) if idx < len(files)
        ]
        return (
            self._read(store, candidates)
            .join(keys, self.key, "semi")
            .select(*self.schema.names)
        )

    def replace(self, store: Store, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        df = materialize(conform_to_template(df, self.schema.names))
        self._require_keys(df)
        single_range_df = df.withColumn("_range", lit(0))
        self._list(store, self._write(store, single_range_df, {0: df.count()}))

    def merge(
        self, store: Store, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> MergeResult:
        """Apply ``upserts`` and delete the keys in ``deletes``. Keys must be unique across both.

        Unchanged rows and deletes of missing keys do not rewrite any files. If a concurrent merge
        commits first, this merge is retried against the new state.
        """
        changes = conform_to_template(upserts, self.schema.names).select(
            self.key, struct("*").alias("_new")
        )
        if deletes is not None:
            changes = union_by_name(changes, deletes.select(self.key))
        changes = materialize(changes)
        self._require_keys(changes)
        return store.transact(lambda txn: self._apply(txn, changes))

    def compact(self, store: Store) -> MergeResult:
        """Compact adjacent small files that fit into one file, leaving the rest untouched.

        The data is unchanged. If a concurrent merge commits first, the compaction is replanned.
        """
        return store.transact(self._compact)

    def superseded(self, store: Store) -> list[str]:
        """List the files that only earlier versions reference. They are not deleted automatically."""
        versions = (
            {file.path for file in self.files(view)}
            for view in store.history(self.name)
        )
        current_paths = next(versions, set())
        superseded_paths = {
            path for paths in versions for path in paths - current_paths
        }
        return [
            (store.root / self.name / path).path for path in sorted(superseded_paths)
        ]

    def _compact(self, store: Store) -> MergeResult:
        groups, capacity = [], 0
        for file in self.files(store):
            if file.n_rows > capacity:
                groups.append([])
                capacity = self.file_rows
            groups[-1].append(file)
            capacity -= file.n_rows
        untouched = [g[0] for g in groups if len(g) == 1]
        to_compact = [g for g in groups if g[1:]]
        if not to_compact:
            return MergeResult(0, len(untouched), 0, 0)
        small_files = [file for group in to_compact for file in group]
        group_idx = self._range_of([group[0] for group in to_compact])
        new_files = self._write(
            store, self._read(store, small_files).withColumn("_range", group_idx), {}
        )
        self._list(store, untouched + new_files)
        return MergeResult(0, len(untouched), len(small_files), len(new_files))

    def _list(self, store: Store, files: Sequence[DataFile]) -> None:
        store.save_json({"files": sorted(files, key=lambda file: file.low)}, self.name)

    def _apply(self, store: Store, changes: DataFrame) -> MergeResult:
        files = self.files(store)
        existing_df = self.look_up(store, changes).select(
            self.key, struct("*").alias("_old")
        )
        changed_df = (
            changes.join(existing_df, self.key, "left")
            .filter("NOT _new <=> _old")
            .drop("_old")
        )
        changed_df = materialize(changed_df)
        change_counts = self._per_range(files, changed_df)
        if not change_counts:
            return MergeResult(0, len(files), 0, 0)
        touched = {idx: file for idx, file in enumerate(files) if idx in change_counts}
        unchanged_df = self._read(store, list(touched.values())).join(
            changed_df, self.key, "anti"
        )
        merged_df = union_by_name(
            changed_df.filter("_new IS NOT NULL").select("_new.*"), unchanged_df
        )
        range_sizes = {
            idx: n + (touched[idx].n_rows if touched else 0)
            for idx, n in change_counts.items()
        }
        new_files = self._write(
            store, merged_df.withColumn("_range", self._range_of(files)), range_sizes
        )
        untouched = [file for idx, file in enumerate(files) if idx not in touched]
        self._list(store, untouched + new_files)
        return MergeResult(
            sum(change_counts.values()), len(untouched), len(touched), len(new_files)
        )

    def _require_keys(self, df: DataFrame) -> None:
        key_counts = df.groupBy(self.key).count()
        if invalid := key_counts.filter(isnull(self.key) | (col("count") > 1)).first():
            raise DataQualityError(
                f"{self.name} needs one row per {self.key}; {invalid[0]} has {invalid[1]}"
            )

    def _read(self, store: Store, files: Sequence[DataFile]) -> DataFrame:
        if not files:
            return create_literal_df(store.spark, [], self.schema)
        paths = [(store.root / self.name / file.path).path for file in files]
        return store.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _range_of(self, files: Sequence[DataFile]) -> Column:
        """Binary search for the index of the last file with ``low`` <= the row's key; 0 if none."""
        bounds_json = lit(json.dumps([file.low for file in files]))
        lower_bounds = from_json(bounds_json, ArrayType(self.schema[self.key].dataType))
        strides = lit([2**power for power in range(len(files).bit_length(), -1, -1)])

        def advance(idx: Column, stride: Column) -> Column:
            return when(
                get(lower_bounds, idx + stride) <= col(self.key), idx + stride
            ).otherwise(idx)

        return aggregate(strides, lit(0), advance)

    def _per_range(self, files: Sequence[DataFile], df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(self._range_of(files).alias("_range")).count().collect())

    def _write(
        self, store: Store, df: DataFrame, range_sizes: Mapping[int, int]
    ) -> list[DataFile]:
        """Write one file per ``_range``, splitting oversized ranges across tasks and files."""
        oversized = {
            idx: size for idx, size in range_sizes.items() if size > 2 * self.file_rows
        }
        is_oversized = col("_range").isin(list(oversized))
        partitioned_df = df.filter(~is_oversized).repartition("_range")
        if oversized:
            n_files = -(-sum(oversized.values()) // self.file_rows)
            partitioned_df = partitioned_df.union(
                df.filter(is_oversized).repartitionByRange(n_files, self.key)
            )
        folder = store.root / self.name / "files" / uuid.uuid4().hex
        writer = partitioned_df.sortWithinPartitions(
            "_range", self.key
        ).write.partitionBy("_range")
        writer.parquet(folder.path)
        reader = store.spark.read.schema(self.schema)
        written_df = reader.parquet(folder.path, recursiveFileLookup=True)
        relative_path = substring_index("_metadata.file_path", "/", -4)
        file_stats = written_df.groupBy(relative_path).agg(
            F.min(self.key), F.max(self.key), count("*")
        )
        return sorted(
            map(DataFile._make, file_stats.collect()), key=lambda file: file.low
        )
