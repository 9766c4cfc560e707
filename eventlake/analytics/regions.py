"""Event counts, casualties and damage by region. All ``events`` arguments hold current event records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    try_divide,
)

from eventlake.models.events import read_events
from eventlake.models.marts import write_mart
from eventlake.operators.ranking import top_per_group
from eventlake.operators.totals import (
    literal_rows,
    narrowed,
    sum_or_zero,
    sum_columns,
    widened,
)

IMPACT_COLUMNS = ("deaths", "injuries", "damage")


def roll_up(events: DataFrame) -> DataFrame:
    """Roll up totals by state, year and event type. ``level`` identifies each row's aggregation level.

    A damage total that overflows bigint becomes null, consistent with individual amounts.
    """
    events = widened(events, "damage")
    group_keys = ("state", "year", "event_type")
    # Pre-aggregate by episode, because the rollup duplicates each input row once per level.
    episode_totals = events.groupBy(*group_keys, "episode_id").agg(
        count("*").alias("events"), *sum_columns(*IMPACT_COLUMNS)
    )
    # A zero-count placeholder row ensures the grand total is present even for empty input.
    placeholder = literal_rows(events.sparkSession, [{"events": 0}], "events bigint")
    level = lit(["type", "year", "state", "all"])[bit_count(grouping_id())]
    return (
        episode_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*group_keys)
        .agg(
            level.alias("level"),
            count_distinct("episode_id").alias("episodes"),
            *(sum_or_zero(name).alias(name) for name in ("events", *IMPACT_COLUMNS)),
        )
        .filter((col("events") > 0) | (col("level") == "all"))
        .select("level", *group_keys, "events", "episodes", *IMPACT_COLUMNS)
        .transform(narrowed, "damage")
    )


def get_top_event_types(events: DataFrame, limit: int = 3) -> DataFrame:
    """Return each state's top event types by damage, with their share of the state total."""
    type_totals = (
        widened(events, "damage")
        .dropna(subset=["state", "event_type"])
        .groupBy("state", "event_type")
        .agg(count("*").alias("events"), *sum_columns("damage"))
    )
    order_by = [desc("damage"), desc("events"), "event_type"]
    top_types = top_per_group(type_totals, ["state"], order_by, limit).join(
        _sum_damage_by_state(type_totals), "state"
    )
    share = try_divide("damage", "state_damage").alias("damage_share")
    return narrowed(
        top_types.select("state", "position", "event_type", "events", "damage", share),
        "damage",
    )


def costliest(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each state's top events by damage, with their cumulative share of the state total."""
    damaging_events = events.filter(col("state").isNotNull() & (col("damage") > 0))
    top_events = top_per_group(
        damaging_events, ["state"], [desc("damage"), "event_id"], limit
    )
    cumulative_damage = F.sum(col("damage").cast("double")).over(
        Window.partitionBy("state").orderBy("position")
    )
    return top_events.join(_sum_damage_by_state(damaging_events), "state").select(
        "state",
        "position",
        "event_id",
        "event_type",
        "cz_name",
        "begin_at",
        "damage",
        (cumulative_damage / col("state_damage")).alias("cumulative_share"),
    )


def region_rollup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the main dashboard table and write it to the marts layer."""
    events = read_events(
        spark, data_dir, "state", "year", "event_type", "episode_id", *IMPACT_COLUMNS
    )
    return write_mart(
        "region_rollup", roll_up(events), "level, state, year, event_type", location
    )


def state_top_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three event types by damage for each state."""
    return get_top_event_types(
        read_events(spark, data_dir, "state", "event_type", "damage")
    )


def costliest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten events by damage for each state."""
    return costliest(
        read_events(
            spark, data_dir, "state", "event_type", "cz_name", "begin_at", "damage"
        )
    )


def _sum_damage_by_state(df: DataFrame) -> DataFrame:
    exact_sum = F.sum(col("damage").cast("decimal(20,0)"))
    return df.groupBy("state").agg(exact_sum.cast("double").alias("state_damage"))
