"""Infer the mapping from forecast zones to counties using only the event reports.

Zone events have no coordinates, and the archive has no zone lookup table. However, most zones are
named after their counties ("COOK ZONE", "NORTHERN COOK", "LAKE AND PORTER"), and the rest can be
matched through the episodes they share with their counties.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from eventlake.models.events import read_events
from eventlake.operators.lookup import lookup, anti_join
from eventlake.operators.ranking import most_frequent
from eventlake.operators.totals import sum_or_zero, sum_columns, widened
from eventlake.storage.scratch import checkpoint, checkpoint_and_measure

# An episode-based match needs at least this many shared episodes, and they must be a majority
# of the zone's episodes that have county events.
MIN_SHARED_EPISODES = 3

_ZONE_KEY = ["state_fips", "zone_fips"]


def match_zones(events_df: DataFrame) -> DataFrame:
    """Return one row per zone-county match, plus one row with a null county per unmatched zone.

    ``method`` is ``name``, ``episodes`` or ``unmatched``. ``confidence`` is the fraction of words in
    the zone name that match county names, or the fraction of the zone's episode votes that went to
    the county. ``weight`` splits the zone's events evenly among its counties.
    """
    episode_counts_df = checkpoint(
        _filter_land_events(events_df)
        .groupBy(
            "state_fips",
            "kind",
            "cz_fips",
            _normalize_area_name(col("cz_name")).alias("name"),
            "episode_id",
        )
        .agg(count("*").alias("events"))
    )
    areas_df, name_metrics = checkpoint_and_measure(
        episode_counts_df.groupBy("state_fips", "kind", "cz_fips", "name")
        .agg(*sum_columns("events"))
        .groupBy("state_fips", "kind", "cz_fips")
        .agg(most_frequent("name", "events").alias("name"), *sum_columns("events")),
        words=F.max(when(col("kind") == "C", array_size(split("name", " ")))),
    )
    zones_df, counties_df = (
        areas_df.filter(col("kind") == kind)
        .drop("kind")
        .toDF("state_fips", f"{prefix}_fips", f"{prefix}_name", f"{prefix}_events")
        for kind, prefix in (("Z", "zone"), ("C", "county"))
    )

    by_name_df = checkpoint(
        _match_by_name(zones_df, counties_df, name_metrics["words"] or 1)
    )
    matches_df = by_name_df.unionByName(
        anti_join(_match_by_episodes(episode_counts_df), by_name_df, _ZONE_KEY)
    )
    weight = try_divide(
        lit(1), count("county_fips").over(Window.partitionBy(*_ZONE_KEY))
    )
    return zones_df.join(
        lookup(matches_df, counties_df, ["state_fips", "county_fips"]),
        _ZONE_KEY,
        "left",
    ).select(
        *_ZONE_KEY,
        "zone_name",
        "county_fips",
        "county_name",
        coalesce("method", lit("unmatched")).alias("method"),
        "confidence",
        weight.alias("weight"),
        "zone_events",
    )


def aggregate_by_county(events_df: DataFrame) -> DataFrame:
    """Sum events, deaths and damage per county, including its weighted share of zone totals.

    Unmatched zones are grouped under a null county in their state, so overall totals are preserved.
    """
    metric_cols = ("events", "deaths", "damage")
    events_df = checkpoint(_filter_land_events(events_df))
    area_totals_df = (
        widened(events_df, "damage")
        .groupBy("state_fips", "kind", "cz_fips")
        .agg(count("*").alias("events"), *sum_columns("deaths", "damage"))
    )
    zone_weights_df = match_zones(events_df).select(
        "state_fips",
        lit("Z").alias("kind"),
        col("zone_fips").alias("cz_fips"),
        "county_fips",
        "weight",
    )
    is_zone = col("kind") == "Z"
    weight = coalesce("weight", lit(1.0))
    county_fips = when(is_zone, col("county_fips")).otherwise(col("cz_fips"))
    return (
        area_totals_df.join(zone_weights_df, ["state_fips", "kind", "cz_fips"], "left")
        .groupBy("state_fips", county_fips.alias("county_fips"))
        .agg(
            *(F.sum(col(name) * weight).alias(name) for name in metric_cols),
            sum_or_zero(when(is_zone, col("events") * weight)).alias("zone_events"),
        )
    )


def county_totals_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return county totals that include events reported by zone, such as heat and snow."""
    columns = (
        "state_fips",
        "cz_type",
        "cz_fips",
        "cz_name",
        "episode_id",
        "deaths",
        "damage",
    )
    return aggregate_by_county(read_events(spark, data_dir, *columns))


def county_zone_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone-to-county mapping, so that zone events can be plotted on a county map."""
    columns = ("state_fips", "cz_type", "cz_fips", "cz_name", "episode_id")
    return match_zones(read_events(spark, data_dir, *columns))


def _filter_land_events(events_df: DataFrame) -> DataFrame:
    """Keep county (``kind`` C) and zone (Z) events that have non-null FIPS codes."""
    classified_df = events_df.withColumn(
        "kind", upper(regexp_extract("cz_type", r"\w+", 0))
    )
    return classified_df.filter(col("kind").isin("C", "Z")).dropna(
        subset=["state_fips", "cz_fips"]
    )


def _normalize_area_name(name: Column) -> Column:
    """Normalize a name to single-spaced uppercase words, dropping ZONE, COUNTY and PARISH."""
    words = regexp_extract_all(upper(name), lit(r"[\p{L}\p{N}]++"), 0)
    filtered_words = F.filter(
        words, lambda word: ~word.isin("ZONE", "COUNTY", "PARISH")
    )
    return nullif(array_join(filtered_words, " "), lit(""))


def _match_by_name(
    zones_df: DataFrame, counties_df: DataFrame, max_words: int
) -> DataFrame:
    """Match the word n-grams of each zone name against the county names in the same state."""
    # Multiple FIPS codes for one name indicate a mistyped code, so use the most frequent one.
    county_lookup_df = counties_df.groupBy("state_fips", "county_name").agg(
        most_frequent("county_fips", "county_events").alias("county_fips")
    )
    word_count = size("words")
    ngrams_df = (
        zones_df.select(*_ZONE_KEY, split("zone_name", " ").alias("words"))
        .filter(col("words").isNotNull())
        .withColumn("first", explode(sequence(lit(1), word_count)))
        .withColumn(
            "last",
            explode(sequence("first", least(word_count, col("first") + max_words - 1))),
        )
        .withColumn("length", col("last") - col("first") + 1)
        .withColumn("county_name", array_join(F.slice("words", "first", "length"), " "))
        .withColumn("share", col("length") / word_count)
        .drop("words")
    )
    # Drop n-grams contained in a longer match, so "SAINT LOUIS" does not also match a county "LOUIS".
    zone_window = Window.partitionBy(*_ZONE_KEY)
    preceding_window = zone_window.orderBy("first", desc("last")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        lookup(ngrams_df, county_lookup_df, ["state_fips", "county_name"], "inner")
        .withColumn("covered_to", F.max("last").over(preceding_window))
        .filter(col("last") > zeroifnull("covered_to"))
        .withColumn("confidence", least(F.sum("share").over(zone_window), lit(1.0)))
        .select(*_ZONE_KEY, "county_fips", lit("name").alias("method"), "confidence")
        .distinct()
    )


def _match_by_episodes(episode_counts_df: DataFrame) -> DataFrame:
    """Match zones by majority vote: each episode votes for the county in the state where it has most events."""
    episode_key = ["state_fips", "episode_id"]
    area_counts_df = episode_counts_df.groupBy(*episode_key, "kind", "cz_fips").agg(
        *sum_columns("events")
    )
    top_counties_df = (
        area_counts_df.filter(col("kind") == "C")
        .groupBy(*episode_key)
        .agg(most_frequent("cz_fips", "events").alias("county_fips"))
    )
    return (
        lookup(
            area_counts_df.filter(col("kind") == "Z"),
            top_counties_df,
            episode_key,
            "inner",
        )
        .groupBy("state_fips", col("cz_fips").alias("zone_fips"), "county_fips")
        .count()
        .groupBy(*_ZONE_KEY)
        .agg(
            most_frequent("county_fips", "count").alias("county_fips"),
            F.max("count").alias("votes"),
            (F.max("count") / F.sum("count")).alias("confidence"),
        )
        .filter((col("votes") >= MIN_SHARED_EPISODES) & (col("confidence") > 0.5))
        .select(
            *_ZONE_KEY, "county_fips", lit("episodes").alias("method"), "confidence"
        )
    )
