"""Change detection between releases of a batch: added, withdrawn and corrected events."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lag,
    lit,
    struct,
    when,
    xxhash64,
)

from eventlake.datasets import DETAILS, RECORD_KEY
from eventlake.functions.file_names import series_of
from eventlake.models.events import get_current_events, build_event_records
from eventlake.operators.lookup import lookup
from eventlake.operators.ranking import last_per_key
from eventlake.operators.totals import narrowed, sum_or_zero, sum_columns, widened
from eventlake.sources.archive import read_raw


def compare_releases(base: DataFrame) -> DataFrame:
    """Compare the staged values of each event file with those of the previous release.

    Only a fingerprint of each record is shuffled, not its narratives. Each window partition, whether
    by event or by series, holds one row per release.
    """
    records = build_event_records(
        base, [*DETAILS.staged_columns, "damage", *RECORD_KEY]
    ).select(
        *RECORD_KEY,
        "event_id",
        "damage",
        fingerprint(DETAILS.staged_columns).alias("content"),
    )
    event_window = Window.partitionBy("series", "event_id").orderBy("source_file")
    event_history = (
        last_per_key(records, ["source_file", "event_id"], ["line_no"])
        .withColumn("series", series_of(col("source_file")))
        .filter(col("series").isNotNull())
        .withColumns(
            {
                "last_held_by": lag("source_file").over(event_window),
                "same": col("content") == lag("content").over(event_window),
            }
        )
    )
    # Records with a null id are excluded from the totals, but their file still counts as a release.
    has_id = col("event_id").isNotNull()
    file_stats = (
        widened(event_history, "damage")
        .groupBy("series", "source_file", "last_held_by")
        .agg(
            count_if(has_id).alias("events"),
            count_if(has_id & col("same")).alias("unchanged"),
            sum_or_zero(when(has_id, col("damage"))).alias("damage"),
        )
        .groupBy("series", "source_file")
        .agg(
            *sum_columns("events", "damage"),
            F.max(struct("last_held_by", "events", "unchanged")).alias("carried"),
        )
    )

    series_window = Window.partitionBy("series").orderBy("source_file")
    previous = lag(struct("source_file", "events", "damage")).over(series_window)
    is_from_previous = col("carried.last_held_by") == col("previous.source_file")
    retained_count = when(is_from_previous, col("carried.events")).otherwise(0)
    unchanged_count = when(is_from_previous, col("carried.unchanged")).otherwise(0)
    return (
        file_stats.withColumn("previous", previous)
        .filter(col("previous").isNotNull())
        .select(
            "source_file",
            col("previous.source_file").alias("previous_file"),
            (col("events") - retained_count).alias("added"),
            (col("previous.events") - retained_count).alias("withdrawn"),
            (retained_count - unchanged_count).alias("changed"),
            unchanged_count.alias("unchanged"),
            (col("damage") - col("previous.damage")).alias("damage_change"),
        )
        .transform(narrowed, "damage_change")
    )


def find_withdrawn_events(base: DataFrame) -> DataFrame:
    """Return current events that are missing from the latest loaded release of their batch."""
    series = series_of(col("source_file")).alias("series")
    files = base.select("source_file").distinct()
    latest_files = files.groupBy(series).agg(F.max("source_file").alias("newest_file"))
    output_columns = ("state", "year", "event_type", "deaths", "damage")
    events = get_current_events(base, ["source_file", *output_columns]).select(
        "*", series
    )
    return (
        lookup(events, latest_files, ["series"], "inner")
        .filter(col("source_file") < col("newest_file"))
        .select("event_id", "source_file", "newest_file", *output_columns)
    )


def withdrawn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events withdrawn by the publisher. Their last record still counts towards totals."""
    return find_withdrawn_events(read_raw(spark, data_dir, DETAILS))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes in each loaded event file since the previous release of its batch."""
    return compare_releases(read_raw(spark, data_dir, DETAILS))


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the columns. ``xxhash64`` skips nulls, so each value is followed by a null flag."""
    hash_inputs = [part for name in columns for part in (name, isnull(name))]
    return struct(*(xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)))
