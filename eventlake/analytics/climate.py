"""Climatology: hazard frequency by location and significance tests for long-term trends."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    asin,
    col,
    collect_list,
    cos,
    count_distinct,
    degrees,
    explode,
    flatten,
    floor,
    get,
    lit,
    map_from_entries,
    nanvl,
    pmod,
    radians,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from eventlake.analytics.maps import filter_valid_coordinates
from eventlake.functions.geo import EARTH_RADIUS_KM, distance_km
from eventlake.models.events import read_events
from eventlake.storage.scratch import checkpoint_and_measure
from eventlake.tasks import repartition_without_coalescing

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z_SCORE = 1.96


def count_hazard_days(
    events: DataFrame, radius_km: float = 40, nodes_per_degree: int = 4
) -> DataFrame:
    """Count the distinct days and years with an event within ``radius_km``, per event type and grid node.

    ``days_per_year`` is averaged over all calendar years from the first event to the last.
    """
    lat = col("begin_lat")
    lon = col("begin_lon")
    year = F.year("day")
    reports = (
        filter_valid_coordinates(events)
        .select("event_type", lat, lon, col("begin_at").cast("date").alias("day"))
        .dropna()
    )
    # Nearby reports of the same type and day map to the same nodes, so co-locate them to aggregate before the next shuffle.
    reports, metrics = checkpoint_and_measure(
        repartition_without_coalescing(
            reports.distinct(), "event_type", "day", floor(lat * 10)
        ),
        years=F.max(year) - F.min(year) + 1,
    )

    # A circle spans more longitudes the closer it is to a pole, and all longitudes if it contains one.
    angular_radius = radius_km / EARTH_RADIUS_KM
    num_lon_nodes = 360 * nodes_per_degree
    half_width = nanvl(
        degrees(asin(math.sin(angular_radius) / cos(radians(lat)))), lit(180.0)
    )
    south, north = (
        F.round((lat + sign * math.degrees(angular_radius)) * nodes_per_degree).cast(
            "int"
        )
        for sign in (-1, 1)
    )
    west, east = (
        F.round((lon + sign * half_width) * nodes_per_degree).cast("int")
        for sign in (-1, 1)
    )
    return (
        reports.withColumn("node_y", explode(sequence(south, north)))
        .withColumn("node_x", explode(sequence(west, east)))
        .withColumn(
            "node_x",
            pmod(col("node_x") + num_lon_nodes // 2, lit(num_lon_nodes))
            - num_lon_nodes // 2,
        )
        .filter(F.abs("node_y") <= num_lon_nodes // 4)
        .filter(
            distance_km(
                lat,
                lon,
                col("node_y") / nodes_per_degree,
                col("node_x") / nodes_per_degree,
            )
            <= radius_km
        )
        .groupBy("event_type", "node_y", "node_x", year.alias("year"))
        .agg(count_distinct("day").alias("days"))
        .groupBy("event_type", "node_y", "node_x")
        .agg(F.sum("days").alias("hazard_days"), F.count("*").alias("years_hit"))
        .withColumn(
            "days_per_year", col("hazard_days") / lit(metrics["years"]).cast("int")
        )
    )


def compute_yearly_trends(events: DataFrame) -> DataFrame:
    """Compute the Mann-Kendall test and Theil-Sen slope of yearly event counts per state and event type.

    All groups use the same year range, from the first event to the last. Two-digit years limit that range
    to about 120 years, so a group's pairwise slopes fit in a single row.
    """
    group_keys = ("state", "event_type")
    yearly_counts, metrics = checkpoint_and_measure(
        events.select(*group_keys, F.year("begin_at").alias("year"))
        .dropna()
        .groupBy(*group_keys, "year")
        .count(),
        first=zeroifnull(F.min("year")),
        last=zeroifnull(F.max("year")),
    )
    n = metrics["last"] - metrics["first"] + 1
    counts = col("counts")
    slopes = col("slopes")

    def pairwise_slopes(count: Column, j: Column) -> Column:
        return transform(
            F.slice(counts, 1, j),
            lambda earlier_count, i: (count - earlier_count) / (j - i),
        )

    def tie_term(value: Column) -> Column:
        return _mann_kendall_variance_term(
            size(F.filter(counts, lambda count: count == value))
        )

    year_range = sequence(lit(metrics["first"]), lit(metrics["last"]))
    tie_correction = aggregate(
        array_distinct(counts), lit(0), lambda acc, value: acc + tie_term(value)
    )
    score = aggregate(slopes, lit(0.0), lambda acc, slope: acc + signum(slope)).cast(
        "bigint"
    )
    num_pairs = n * (n - 1) // 2
    stddev = sqrt((_mann_kendall_variance_term(n) - tie_correction) / 18)
    z = col("z")
    return (
        yearly_counts.groupBy(*group_keys)
        .agg(
            F.sum("count").alias("events"),
            map_from_entries(collect_list(struct("year", "count"))).alias("of"),
        )
        .withColumn(
            "counts", transform(year_range, lambda year: zeroifnull(col("of")[year]))
        )
        .withColumn("slopes", sort_array(flatten(transform(counts, pairwise_slopes))))
        .withColumns(
            {
                "score": score,
                "slope": (
                    get(slopes, (num_pairs - 1) // 2) + get(slopes, num_pairs // 2)
                )
                / 2,
            }
        )
        .withColumn("z", zeroifnull(try_divide(col("score") - signum("score"), stddev)))
        .withColumn(
            "trend",
            when(z > CRITICAL_Z_SCORE, "rising")
            .when(z < -CRITICAL_Z_SCORE, "falling")
            .otherwise("none"),
        )
        .drop("of", "counts", "slopes")
    )


def hazard_day_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hazard days per year for each event type within 40 km of each quarter-degree grid node."""
    return count_hazard_days(
        read_events(spark, data_dir, "event_type", "begin_at", "begin_lat", "begin_lon")
    )


def trend_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for a trend in report frequency per state and event type, and estimate the change per year."""
    return compute_yearly_trends(
        read_events(spark, data_dir, "state", "event_type", "begin_at")
    )


def _mann_kendall_variance_term(n: Column | int) -> Column | int:
    """Return 18 times the variance of the Mann-Kendall score for ``n`` distinct values in random order."""
    return n * (n - 1) * (2 * n + 5)
