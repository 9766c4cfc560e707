"""A Parquet table store with atomic multi-table commits.

Spark cannot update Parquet in place or overwrite a table it is reading, so every write goes to a
new directory (a part) under ``data/``. A versioned JSON manifest under ``commits/`` lists the parts
of each table. Readers use the latest version, which gives them snapshot isolation: they never see
a partial commit, or the output of a job that failed before committing.
"""

import json
import posixpath
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import StructType

from eventlake.operators.lookup import lookup
from eventlake.storage import files

# Each append or upsert adds a part, and superseded rows are filtered out on read (merge-on-read). Above
# this limit the newest parts are compacted, stopping at an older part that exceeds their combined size.
# Compaction cost therefore scales with the size of the changes, and most of the table is not rewritten.
MAX_PARTS = 8


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed first. Retry against the latest snapshot."""


class Snapshot:
    """A view of a store's tables as of one commit. Version 0 is the empty store before the first commit."""

    def __init__(self, store: "Store", version: int, tables: dict, notes: dict):
        self.store = store
        self.version = version
        self.tables = tables
        self.notes = notes

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def properties(self, name: str) -> dict:
        return self.tables[name]["properties"]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise LookupError(f"There is no table {name} in {self.store.root}")
        return self._read_parts(name, self.tables[name]["parts"])

    def begin(self) -> "Draft":
        """Begin a transaction, which can commit only while this is still the latest snapshot."""
        return Draft(self.store, self.version, dict(self.tables), self.notes)

    def _read_parts(self, name: str, parts: list[dict]) -> DataFrame:
        schema = self.schema(name)
        # Consecutive append-only parts share one scan; each upsert forms its own group.
        part_groups = [
            list(group)
            for _, group in groupby(parts, lambda part: part.get("keys_path"))
        ]
        scans = [
            self._scan(schema, *(part["path"] for part in group))
            for group in part_groups
        ]
        upserts = {
            seq: group[0]
            for seq, group in enumerate(part_groups)
            if seq and "keys_path" in group[0]
        }
        if not upserts:
            return reduce(DataFrame.union, scans)

        key_columns = self.tables[name]["key"]
        replaced = _union_with_sequence(
            {seq: self._replaced_keys(name, part) for seq, part in upserts.items()}
        )
        joined_df = lookup(
            _union_with_sequence(dict(enumerate(scans))),
            replaced.groupBy(*key_columns).agg(F.max("_turn").alias("_replaced_in")),
            key_columns,
            nulls_match=True,
            table_rows=sum(part["keys"] for part in upserts.values()),
        )
        return joined_df.filter(col("_turn") >= zeroifnull("_replaced_in")).drop(
            "_turn", "_replaced_in"
        )

    def _replaced_keys(self, name: str, *upserts: dict) -> DataFrame:
        key_schema = StructType(
            [self.schema(name)[column] for column in self.tables[name]["key"]]
        )
        return self._scan(key_schema, *(part["keys_path"] for part in upserts))

    def _scan(self, schema: StructType, *paths: str) -> DataFrame:
        return self.store.spark.read.schema(schema).parquet(*paths)


class Draft(Snapshot):
    """A transaction on top of a snapshot. It reads its own writes; other readers see them after ``commit``."""

    def write(
        self,
        name: str,
        df: DataFrame,
        properties: Mapping | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Create or replace a table, and return the written rows with all of their columns.

        ``columns`` optionally restricts the table schema. The ``layer`` property selects the output
        directory. The ``sorted_by`` property sorts every file by that column to enable data skipping.
        """
        properties = dict(properties or {})
        path = self._save(name, df, properties)
        schema = (df.select(*columns) if columns else df).schema
        self.tables[name] = {
            "schema": schema.jsonValue(),
            "properties": properties,
            "parts": [{"path": path}],
        }
        return self._scan(df.schema, path)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, adding any new columns to the table schema, and return the written rows."""
        path = self._save(name, df)
        self._add_part(name, df, {"path": path})
        return self._scan(df.schema, path)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        replaced: DataFrame | None = None,
        replaced_count: int | None = None,
    ) -> DataFrame:
        """Write rows as ``append`` does, replacing all existing rows with the same key.

        Pass ``replaced`` with all keys to delete when they go beyond the keys in ``df``.
        The keys are read back and counted unless ``replaced_count`` is provided.
        Key matching is null-safe. All upserts to a table must use the same key columns.
        """
        if self.tables.get(name, {}).get("key", list(key_columns)) != list(key_columns):
            raise ValueError(f"{name} is keyed by {self.tables[name]['key']}")
        path = self._save(name, df)
        keys_path = (
            path
            if replaced is None
            else self._save(name, replaced.select(*key_columns))
        )
        key_count = (
            self._scan(df.select(*key_columns).schema, keys_path).count()
            if replaced_count is None
            else replaced_count
        )
        self._add_part(
            name,
            df,
            {"path": path, "keys_path": keys_path, "keys": key_count},
            key=list(key_columns),
        )
        return self._scan(df.schema, path)

    def commit(self, **notes) -> Snapshot:
        """Commit all changes atomically, recording ``notes`` as commit metadata."""
        snapshot = Snapshot(
            self.store, self.version + 1, dict(self.tables), self.notes | notes
        )
        manifest_json = json.dumps({"notes": snapshot.notes, "tables": snapshot.tables})
        try:
            files.create_exclusive(
                self.store.spark,
                self.store.commit_path(snapshot.version),
                manifest_json,
            )
        except FileExistsError as exc:
            raise ConcurrentCommitError(
                f"{self.store.root} changed while this job ran"
            ) from exc
        return snapshot

    def _save(self, name: str, df: DataFrame, properties: dict | None = None) -> str:
        if properties is None:
            properties = self.properties(name) if name in self else {}
        part_name = f"{self.version + 1:06d}-{uuid4().hex[:12]}"
        path = posixpath.join(
            self.store.root, "data", properties.get("layer", ""), name, part_name
        )
        if properties.get("sorted_by") in df.columns:
            df = df.sortWithinPartitions(properties["sorted_by"])
        df.write.parquet(path)
        return path

    def _add_part(self, name: str, df: DataFrame, part: dict, **table_metadata) -> None:
        table = self.tables.get(name, {"properties": {}, "parts": []})
        existing_schema = self.schema(name) if name in self else StructType()
        schema = StructType(
            [
                *existing_schema,
                *(f for f in df.schema if f.name not in existing_schema.names),
            ]
        )
        self.tables[name] = (
            table
            | table_metadata
            | {"schema": schema.jsonValue(), "parts": [*table["parts"], part]}
        )
        if len(self.tables[name]["parts"]) > MAX_PARTS:
            self._merge_newest_parts(name)

    def _merge_newest_parts(self, name: str) -> None:
        parts = self.tables[name]["parts"]
        sizes = [files.total_bytes(self.store.spark, part["path"]) for part in parts]
        start_index = len(parts) - 2
        while start_index and sizes[start_index - 1] <= sum(sizes[start_index:]):
            start_index -= 1
        compacted_part = {
            "path": self._save(
                name, self._read_parts(name, parts[start_index:]).hint("rebalance")
            )
        }
        if start_index and (
            upserts := [part for part in parts[start_index:] if "keys_path" in part]
        ):
            keys_path = self._save(name, self._replaced_keys(name, *upserts).distinct())
            compacted_part |= {
                "keys_path": keys_path,
                "keys": sum(part["keys"] for part in upserts),
            }
        self.tables[name]["parts"] = [*parts[:start_index], compacted_part]


class Store:
    """A set of versioned tables under one root path, on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        version = self._latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(files.read_text(self.spark, self.commit_path(version)))
        return Snapshot(self, version, manifest["tables"], manifest["notes"])

    def begin(self) -> Draft:
        return self.snapshot().begin()

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def replace(
        self, name: str, df: DataFrame, properties: Mapping | None = None
    ) -> DataFrame:
        """Create or replace a table in a single commit, and return the committed table."""
        draft = self.begin()
        draft.write(name, df, properties)
        return draft.commit().read(name)

    def commit_path(self, version: int) -> str:
        return f"{self.root}/commits/{version:010d}/tables.json"

    def _latest_version(self) -> int:
        # Versions are contiguous, so an exponential search finds the latest without listing every commit.
        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self.commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


def _union_with_sequence(scans: Mapping[int, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (scan.withColumn("_turn", lit(seq)) for seq, scan in scans.items()),
    )
