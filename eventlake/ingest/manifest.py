"""The manifest table: one row per published file, with its download status.

No constraints are enforced. Rows and keys may be duplicated and any value may be null. Every job
preserves such rows and handles identical rows the same way.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    when,
    zeroifnull,
)

from eventlake.operators.lookup import lookup
from eventlake.operators.totals import literal_rows, sum_or_zero
from eventlake.sources.archive import SCHEMAS, read_table
from eventlake.storage.scratch import work_folder
from eventlake.storage.store import Draft, Store

TABLE = "file_tracker"
COLUMNS = tuple(column.split()[0] for column in SCHEMAS[TABLE].split(","))

# The key that identifies a file, and a looser key that also matches same-named files in other sources.
FILE_KEY = ("source_name", "file_name")
FILE_NAME_KEY = ("file_name",)


class Manifest:
    """The persisted manifest. Jobs commit their reports to the same store along with their changes."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    @classmethod
    def from_archive(cls, spark: SparkSession, data_dir: str) -> "Manifest":
        """Create a manifest in the work folder, initialized from the archive's manifest."""
        manifest = cls(spark, work_folder(spark, "manifest"))
        manifest.replace(read_table(spark, data_dir, TABLE))
        return manifest

    @property
    def location(self) -> str:
        return self.store.root

    def begin(self) -> Draft:
        """Begin a transaction, first creating an empty manifest if none exists."""
        draft = self.store.begin()
        if TABLE in draft:
            return draft
        draft.write(TABLE, self._no_rows())
        draft.commit()
        return self.store.begin()

    def read(self) -> DataFrame:
        snapshot = self.store.snapshot()
        return snapshot.read(TABLE) if TABLE in snapshot else self._no_rows()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the manifest with ``df`` and return the stored rows, including any extra columns."""
        draft = self.store.begin()
        stored = draft.write(TABLE, df, columns=COLUMNS)
        draft.commit()
        return stored

    def reset(self) -> int:
        """Truncate the manifest so that all files are rediscovered; return the number of rows deleted."""
        draft = self.begin()
        deleted_count = draft.read(TABLE).count()
        draft.write(TABLE, self._no_rows())
        draft.commit()
        return deleted_count

    def _no_rows(self) -> DataFrame:
        return literal_rows(self.store.spark, [], SCHEMAS[TABLE])


def filter_pending(manifest: DataFrame) -> DataFrame:
    """Return the rows pending download, excluding those with a null ``downloaded`` flag."""
    return manifest.filter(~col("downloaded")).select("file_name", "url", "source_name")


def mark_downloaded(
    manifest: DataFrame,
    attempts: DataFrame,
    join_keys: Sequence[str] = FILE_NAME_KEY,
    success_count: int | None = None,
) -> DataFrame:
    """Mark rows as downloaded as of their latest successful attempt, and add ``newly_marked``.

    If ``success_count`` is provided and is small enough to broadcast, the manifest is not shuffled.
    """
    latest_successes = (
        attempts.filter("ok")
        .groupBy(*join_keys)
        .agg(F.max("attempted_at").alias("arrived_at"))
    )
    has_success = col("arrived_at").isNotNull()
    changes = {
        "downloaded": when(has_success, True).otherwise(col("downloaded")),
        "date_downloaded": coalesce("arrived_at", "date_downloaded"),
        "newly_marked": has_success & ~col("downloaded").eqNullSafe(True),
    }
    return (
        lookup(manifest, latest_successes, join_keys, table_rows=success_count)
        .withColumns(changes)
        .drop("arrived_at")
    )


def summarize_progress(manifest: DataFrame) -> DataFrame:
    """Aggregate file counts and bytes by source and status: ``downloaded``, ``pending`` or ``unknown``."""
    downloaded = col("downloaded")
    status = (
        when(downloaded, "downloaded").when(~downloaded, "pending").otherwise("unknown")
    )
    return manifest.groupBy("source_name", status.alias("status")).agg(
        count("*").alias("files"),
        count_distinct("file_name").alias("names"),
        sum_or_zero("size_bytes").alias("total_bytes"),
        count_if(zeroifnull("size_bytes") == 0).alias("unsized"),
        F.min("date_discovered").alias("oldest_discovered"),
        F.max("date_downloaded").alias("last_downloaded"),
    )


def manifest_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files pending download."""
    return filter_pending(read_table(spark, data_dir, TABLE))


def manifest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report download progress per source."""
    return summarize_progress(read_table(spark, data_dir, TABLE))


def manifest_mark_downloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the download log to the manifest and store the result. This is idempotent."""
    marked = mark_downloaded(
        read_table(spark, data_dir, TABLE), read_table(spark, data_dir, "download_log")
    )
    return Manifest(spark, work_folder(spark, "manifest")).replace(marked)


def manifest_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a stored copy of the manifest twice, and report the deleted and remaining row counts."""
    manifest = Manifest.from_archive(spark, data_dir)
    counts = {
        "deleted_rows": manifest.reset(),
        "remaining_rows": manifest.read().count(),
        "deleted_again": manifest.reset(),
    }
    return literal_rows(spark, [counts], ", ".join(f"{name} bigint" for name in counts))
