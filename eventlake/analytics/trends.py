"""Time series analytics for events.

Events are aggregated by month or day before any window function is applied, so the size of a window
partition is bounded by the date range rather than by the number of events in a state.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    struct,
    trunc,
    when,
)

from eventlake.datasets import DETAILS, RECORD_KEY
from eventlake.functions.timestamps import decade_of
from eventlake.models.events import build_event_records, deduplicate_events, read_events
from eventlake.operators.totals import narrowed, sum_columns, widened
from eventlake.sources.archive import read_raw
from eventlake.storage.scratch import checkpoint_and_measure

KEYWORDS = ("road", "roof", "power")


def monthly_series(events: DataFrame) -> DataFrame:
    """Build a gap-filled monthly series per state, with rolling 12-month and prior-year event counts."""
    monthly_df, month_range = checkpoint_and_measure(
        widened(events, "damage")
        .dropna(subset=["state", "begin_at"])
        .groupBy("state", trunc(col("begin_at").cast("date"), "month").alias("month"))
        .agg(count("*").alias("events"), *sum_columns("damage")),
        first=F.min("month").cast("string"),
        last=F.max("month").cast("string"),
    )
    first_month, last_month = (
        lit(month_range[bound]).cast("date") for bound in ("first", "last")
    )
    months = explode(sequence(first_month, last_month, expr("INTERVAL 1 MONTH")))
    date_spine_df = monthly_df.select("state").distinct().withColumn("month", months)

    month_window = Window.partitionBy("state").orderBy("month")
    rolling_12m_events = F.sum("events").over(month_window.rowsBetween(-11, 0))
    return (
        date_spine_df.join(monthly_df, ["state", "month"], "left")
        .fillna(0)
        .transform(narrowed, "damage")
        .withColumn(
            "events_12m",
            when(row_number().over(month_window) >= 12, rolling_12m_events),
        )
        .withColumn("events_year_before", lag("events", 12).over(month_window))
    )


def seasonality(events: DataFrame) -> DataFrame:
    """Count events per state and event type, pivoted to one column per calendar month."""
    month_columns = {f"m{month:02d}": month for month in range(1, 13)}
    counts = (
        count_if(F.month("begin_at") == month).alias(name)
        for name, month in month_columns.items()
    )
    return (
        events.dropna(subset=["state", "event_type", "begin_at"])
        .groupBy("state", "event_type")
        .agg(*counts, count("*").alias("events"))
        .withColumn(
            "peak_month",
            array_position(array(*month_columns), greatest(*month_columns)).cast("int"),
        )
    )


def compute_recurrence(events: DataFrame) -> DataFrame:
    """Compute gaps and consecutive-day streaks in event start dates, per state and event type."""
    group_keys = ["state", "event_type"]
    day_window = Window.partitionBy(*group_keys).orderBy("day")
    is_streak_start = ~col("gap").eqNullSafe(1)
    event_days_df = (
        events.select(*group_keys, col("begin_at").cast("date").alias("day"))
        .dropna()
        .distinct()
        .withColumn("gap", datediff("day", lag("day").over(day_window)))
        .withColumn("since", F.max(when(is_streak_start, col("day"))).over(day_window))
        .withColumn("streak", datediff("day", "since") + 1)
    )
    return event_days_df.groupBy(*group_keys).agg(
        count("*").alias("event_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        avg("gap").alias("mean_gap_days"),
        F.max("gap").alias("longest_gap_days"),
        F.max("streak").alias("longest_streak"),
        min_by("since", struct(-col("streak"), "since")).alias("streak_start"),
    )


def compute_keyword_shares(
    base_df: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Compute the share of current events that mention each keyword as a whole word, by state and decade.

    Only events with a narrative are counted. The input is the base table, so that narratives are
    searched before deduplication and the text is never shuffled.
    """
    narrative_cols = ("event_narrative", "episode_narrative")
    # Place the lookbehind after the keyword so that it runs only on a match, not at every character.
    patterns = (
        rf"(?i){word}(?<![a-z]{word})(?![a-z])" for word in map(re.escape, keywords)
    )
    mentions = array(
        *(concat_ws(" ", *narrative_cols).rlike(pattern) for pattern in patterns)
    )
    records_df = build_event_records(
        base_df, ["event_id", *RECORD_KEY, "state", "begin_at", *narrative_cols]
    ).select(
        "event_id",
        *RECORD_KEY,
        "state",
        decade_of(col("begin_at")).alias("decade"),
        when(coalesce(*narrative_cols).isNotNull(), mentions).alias("mentions"),
    )
    return (
        deduplicate_events(records_df, ["state", "decade", "mentions"])
        .dropna()
        .select("state", "decade", posexplode("mentions").alias("at", "mentioned"))
        .groupBy("state", "decade", lit(list(keywords))[col("at")].alias("keyword"))
        .agg(
            count("*").alias("narrated_events"),
            count_if("mentioned").alias("mentioning_events"),
        )
        .withColumn("share", col("mentioning_events") / col("narrated_events"))
    )


def state_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled monthly series of event counts and damage per state."""
    return monthly_series(read_events(spark, data_dir, "state", "begin_at", "damage"))


def seasonality_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by calendar month for each state and event type."""
    return seasonality(read_events(spark, data_dir, "state", "event_type", "begin_at"))


def event_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurrence statistics for each state and event type."""
    return compute_recurrence(
        read_events(spark, data_dir, "state", "event_type", "begin_at")
    )


def narrative_keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often narratives mention "road", "roof" and "power", by state and decade."""
    return compute_keyword_shares(read_raw(spark, data_dir, DETAILS))
