"""Group related events by episode, temporal overlap or spatiotemporal proximity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    sort_array,
    stack,
    struct,
)

from eventlake.analytics.maps import filter_valid_coordinates
from eventlake.analytics.regions import IMPACT_COLUMNS
from eventlake.functions.timestamps import to_epoch_seconds
from eventlake.models.events import read_events
from eventlake.operators.clusters import cluster_points
from eventlake.operators.running import running_total
from eventlake.operators.totals import narrowed, sum_columns, widened

AREA_KEY = ("state_fips", "cz_type", "cz_fips")


def episodes(events: DataFrame) -> DataFrame:
    """Summarize each episode's affected areas, event types, time range, impact and most severe event."""
    severity_order = struct(-col("deaths"), -col("damage"), "event_id")
    return (
        widened(events, "damage")
        .filter(col("episode_id").isNotNull())
        .groupBy("episode_id")
        .agg(
            count("*").alias("events"),
            count_distinct(*AREA_KEY).alias("areas"),
            sort_array(collect_set("event_type")).alias("event_types"),
            F.min("begin_at").alias("begin_at"),
            F.max("end_at").alias("end_at"),
            *sum_columns(*IMPACT_COLUMNS),
            min_by("event_id", severity_order).alias("worst_event_id"),
        )
        .transform(narrowed, "damage")
    )


def compute_concurrency(events: DataFrame) -> DataFrame:
    """Compute each state's peak concurrent events (endpoints inclusive) and total time with an active event.

    Uses a sweep line over begin and end times, partitioned by day so no single task processes a whole state.
    """
    intervals = events.filter(
        col("state").isNotNull() & (col("begin_at") <= col("end_at"))
    )
    endpoints = stack(lit(2), "begin_at", lit(1), "end_at", lit(-1)).alias(
        "instant", "step"
    )
    deltas = (
        intervals.select("state", endpoints)
        .groupBy("state", "instant")
        .agg(count_if(col("step") == 1).alias("begins"), F.sum("step").alias("change"))
    )
    running_counts = running_total(
        deltas, ["state"], "instant", "change", block=col("instant").cast("date")
    )

    active_count = col("before") + col("begins")
    # Each active period contributes its duration by adding its end time and subtracting its start time.
    is_period_end = (col("before") + col("change") == 0).cast("int")
    is_period_start = (col("before") == 0).cast("int")
    return running_counts.groupBy("state").agg(
        F.sum("begins").alias("events"),
        F.max(active_count).alias("peak_events"),
        min_by("instant", struct(-active_count, "instant")).alias("peak_at"),
        F.sum(
            (is_period_end - is_period_start) * to_epoch_seconds(col("instant"))
        ).alias("active_seconds"),
    )


def to_spacetime_points(events: DataFrame, *columns) -> DataFrame:
    """Select ``lat, lon, t`` and the given columns for events with valid coordinates and a begin time."""
    return (
        filter_valid_coordinates(events)
        .filter(col("begin_at").isNotNull())
        .select(
            col("begin_lat").alias("lat"),
            col("begin_lon").alias("lon"),
            to_epoch_seconds(col("begin_at")).alias("t"),
            *columns,
        )
    )


def cluster_storms(
    events: DataFrame, radius_km: float = 20.0, max_gap_minutes: int = 30
) -> DataFrame:
    """Cluster events into connected components, linking reports that are close in both space and time."""
    points = to_spacetime_points(events, col("event_id").alias("id"))
    return cluster_points(points, radius_km, max_gap_minutes * 60).withColumnRenamed(
        "id", "event_id"
    )


def episode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into one row per weather episode."""
    columns = (
        "episode_id",
        *AREA_KEY,
        "event_type",
        "begin_at",
        "end_at",
        *IMPACT_COLUMNS,
    )
    return episodes(read_events(spark, data_dir, *columns))


def peak_concurrent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent events and the total active time for each state."""
    return compute_concurrency(
        read_events(spark, data_dir, "state", "begin_at", "end_at")
    )


def storm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reports into storms, regardless of state and episode boundaries."""
    return cluster_storms(
        read_events(spark, data_dir, "begin_lat", "begin_lon", "begin_at")
    )
