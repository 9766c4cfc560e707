"""Approximate aggregations with bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from eventlake.datasets import DETAILS
from eventlake.models.events import read_events
from eventlake.models.marts import write_mart
from eventlake.models.staging import stage
from eventlake.operators.totals import sum_or_zero, sum_columns
from eventlake.sources.archive import read_raw
from eventlake.storage.scratch import checkpoint_and_measure

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors away.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def id_sketches(base: DataFrame) -> DataFrame:
    """Compute row counts and mergeable HLL sketches of episode and event ids per state and year, across all releases."""
    return (
        stage(base, DETAILS, ["state", "year", "episode_id", "event_id"])
        .groupBy("state", "year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("episode_id", SKETCH_BITS).alias("episodes"),
            hll_sketch_agg("event_id", SKETCH_BITS).alias("events"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches into distinct count estimates per state and year, per state, per year and overall."""
    level = lit(["state_year", "state", "year", "all"])[grouping_id().cast("int")]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("episodes", "events")
    ]
    return (
        sketches.cube("state", "year")
        .agg(level.alias("level"), *sum_columns("row_count"), *estimates)
        .select(
            "level", "state", "year", "row_count", "approx_episodes", "approx_events"
        )
    )


def estimate_damage_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate damage quantiles per event type, over events with positive damage."""
    quantiles = percentile_approx("damage", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        events.filter(col("event_type").isNotNull() & (col("damage") > 0))
        .groupBy("event_type")
        .agg(
            count("*").alias("events"),
            F.max("damage").alias("max_damage"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_places(events: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return the begin locations that account for at least ``1 / inverse_support`` of the events with a location.

    Consumers tolerate approximate counts, but these are exact. Map-side aggregation is cheap compared
    with resolving the current events, so a sketch would save nothing.
    """
    place_counts, metrics = checkpoint_and_measure(
        events.dropna(subset=["state", "begin_location"])
        .groupBy("state", "begin_location")
        .agg(count("*").alias("approx_events")),
        events=sum_or_zero("approx_events"),
    )
    total = lit(metrics["events"]).cast("bigint")
    return place_counts.filter(
        col("approx_events") * inverse_support >= total
    ).withColumn("total_events", total)


def approx_distinct_episodes(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct episodes and events, persisting the sketches so dashboards can merge them as needed."""
    sketches = id_sketches(read_raw(spark, data_dir, DETAILS))
    return estimate_distinct_counts(
        write_mart("id_sketches", sketches, "state, year", location)
    )


def approx_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail damage per event type."""
    return estimate_damage_quantiles(
        read_events(spark, data_dir, "event_type", "damage")
    )


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently reported begin locations."""
    return find_frequent_places(read_events(spark, data_dir, "state", "begin_location"))
