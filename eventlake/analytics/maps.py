"""Map layers: county choropleths, density grids, point samples and event tracks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    posexplode,
    rank,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from eventlake.datasets import LOCATIONS, RECORD_KEY
from eventlake.functions.geo import distance_km, is_point
from eventlake.functions.timestamps import decade_of
from eventlake.models.events import read_events
from eventlake.models.staging import stage
from eventlake.operators.lookup import lookup
from eventlake.operators.ranking import most_frequent, last_per_key, top_per_group
from eventlake.operators.running import running_total
from eventlake.operators.totals import narrowed, sum_columns, widened
from eventlake.sources.archive import read_raw
from eventlake.storage.scratch import checkpoint

# Grid cell size in degrees, by zoom level. Each is an integer multiple of the last (finest) size.
CELL_DEGREES = (4.0, 1.0, 0.25)

# Tracks are processed in chunks of 2**16 indexes, so a 32-bit index allows at most 2**16 chunks.
_TRACK_CHUNK_BITS = 16


def filter_valid_coordinates(events: DataFrame) -> DataFrame:
    """Keep only events with valid begin coordinates."""
    return events.filter(is_point(col("begin_lat"), col("begin_lon")))


def county_totals(events: DataFrame, classes: int = 5) -> DataFrame:
    """Aggregate per county or zone and decade, assigning quantile classes by the fraction of areas with less damage."""
    group_keys = ["state_fips", "cz_type", "cz_fips", "decade"]
    totals = checkpoint(
        widened(events, "damage")
        .withColumn("decade", decade_of(col("begin_at")))
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "cz_name")
        .agg(count("*").alias("events"), *sum_columns("deaths", "damage"))
        .groupBy(*group_keys)
        .agg(
            most_frequent("cz_name", "events").alias("cz_name"),
            *sum_columns("events", "deaths", "damage"),
        )
    )
    ranks = running_total(
        totals.groupBy("decade", "damage").count(), ["decade"], "damage", "count"
    )
    damage_class = (
        (1 + expr(f"{classes:d} * before div total")).cast("int").alias("damage_class")
    )
    return narrowed(
        lookup(
            totals, ranks.select("decade", "damage", damage_class), ["decade", "damage"]
        ),
        "damage",
    )


def grid_pyramid(events: DataFrame) -> DataFrame:
    """Aggregate per grid cell at every zoom level. Coarser levels are rolled up from the finest."""
    min_cell_size = CELL_DEGREES[-1]
    cells = widened(filter_valid_coordinates(events), "damage").groupBy(
        floor(col("begin_lat") / min_cell_size).alias("y"),
        floor(col("begin_lon") / min_cell_size).alias("x"),
        "event_type",
    )
    scales = lit([cell_size / min_cell_size for cell_size in CELL_DEGREES])
    cell_coords = (
        floor(col(axis) / col("scale")).cast("int").alias(f"cell_{axis}")
        for axis in "yx"
    )
    return (
        cells.agg(count("*").alias("events"), *sum_columns("deaths", "damage"))
        .select("*", posexplode(scales).alias("zoom", "scale"))
        .groupBy("zoom", *cell_coords, "event_type")
        .agg(*sum_columns("events", "deaths", "damage"))
        .groupBy("zoom", "cell_y", "cell_x")
        .agg(
            *sum_columns("events", "deaths", "damage"),
            most_frequent("event_type", "events").alias("top_event_type"),
        )
        .transform(narrowed, "damage")
    )


def sample_points(events: DataFrame, per_state: int = 50, seed: int = 0) -> DataFrame:
    """Sample events uniformly within each state, weighting each by the number of events it represents.

    The lowest id hashes are selected, so the sample does not depend on row order or partitioning.
    """
    valid_events = filter_valid_coordinates(events).filter(col("state").isNotNull())
    sampled = top_per_group(
        valid_events,
        ["state"],
        [xxhash64("event_id", lit(seed)), "event_id"],
        per_state,
    )
    weight = count("*") / least(count("*"), lit(per_state))
    return sampled.join(
        valid_events.groupBy("state").agg(weight.alias("weight")), "state"
    ).select("event_id", "state", "event_type", "begin_lat", "begin_lon", "weight")


def build_track_chunks(locations: DataFrame) -> DataFrame:
    """Build each event's track from its latest release, as chunks of ``points`` ordered by the ``stretch`` index.

    ``next`` holds the first point of the following chunk. Nearly every track fits in a single chunk.
    """
    event_window = Window.partitionBy("event_id")
    return (
        _deduplicate_track_points(locations)
        .groupBy(
            "event_id",
            "source_file",
            shiftright("index", _TRACK_CHUNK_BITS).alias("stretch"),
        )
        .agg(sort_array(collect_list("point")).alias("points"))
        .withColumn("age", rank().over(event_window.orderBy(desc("source_file"))))
        .filter((col("age") == 1) & col("stretch").isNotNull())
        .withColumn(
            "next", lead(col("points")[0]).over(event_window.orderBy("stretch"))
        )
        .drop("age")
    )


def tracks(locations: DataFrame) -> DataFrame:
    """Summarize each event's track from the locations base table, using only the event's latest release."""
    chunk_keys = ["event_id", "source_file", "stretch"]
    previous_point = lag("point").over(Window.partitionBy(*chunk_keys).orderBy("index"))
    bbox_aggs = {"min_lat": F.min, "max_lat": F.max, "min_lon": F.min, "max_lon": F.max}
    chunks = (
        _deduplicate_track_points(locations)
        .withColumn("stretch", shiftright("index", _TRACK_CHUNK_BITS))
        .withColumn("previous", previous_point)
        .groupBy(*chunk_keys)
        .agg(
            count("*").alias("points"),
            F.min("point.latitude").alias("min_lat"),
            F.max("point.latitude").alias("max_lat"),
            F.min("point.longitude").alias("min_lon"),
            F.max("point.longitude").alias("max_lon"),
            F.min("point").alias("first"),
            F.max("point").alias("last"),
            F.sum(_segment_length_km(col("previous"), col("point"))).alias("km"),
        )
    )

    event_window = Window.partitionBy("event_id")
    return (
        chunks.withColumn("age", rank().over(event_window.orderBy(desc("source_file"))))
        .filter((col("age") == 1) & col("stretch").isNotNull())
        .withColumn("previous", lag("last").over(event_window.orderBy("stretch")))
        .groupBy("event_id", "source_file")
        .agg(
            *sum_columns("points"),
            *(agg_fn(name).alias(name) for name, agg_fn in bbox_aggs.items()),
            F.min("first")["location_name"].alias("first_place"),
            F.max("last")["location_name"].alias("last_place"),
            F.sum(col("km") + _segment_length_km(col("previous"), col("first"))).alias(
                "length_km"
            ),
        )
    )


def county_map_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per county or zone and decade, binned into five choropleth classes."""
    columns = (
        "state_fips",
        "cz_type",
        "cz_fips",
        "cz_name",
        "begin_at",
        "deaths",
        "damage",
    )
    return county_totals(read_events(spark, data_dir, *columns))


def map_grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event density on a square grid at three zoom levels."""
    columns = ("begin_lat", "begin_lon", "event_type", "deaths", "damage")
    return grid_pyramid(read_events(spark, data_dir, *columns))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 50 events per state, with weights, for a scatter map."""
    return sample_points(
        read_events(spark, data_dir, "state", "event_type", "begin_lat", "begin_lon")
    )


def event_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each event's valid track points, including the track length and bounding box."""
    return tracks(read_raw(spark, data_dir, LOCATIONS))


def _deduplicate_track_points(locations: DataFrame) -> DataFrame:
    """Keep the last ``point`` by line number for each event, release and ``index``."""
    columns = ["event_id", "location_index", "location_name", "latitude", "longitude"]
    staged = stage(locations, LOCATIONS, columns, RECORD_KEY).filter(
        col("event_id").isNotNull()
    )
    # Keep rows with invalid coordinates under a null index, so their release still supersedes older ones.
    index = when(is_point(col("latitude"), col("longitude")), col("location_index"))
    point = struct("index", "latitude", "longitude", "location_name").alias("point")
    return last_per_key(
        staged.withColumn("index", index).select(
            "event_id", *RECORD_KEY, "index", point
        ),
        ["event_id", "source_file", "index"],
        ["line_no"],
    )


def _segment_length_km(start: Column, end: Column) -> Column:
    return zeroifnull(
        distance_km(
            start["latitude"], start["longitude"], end["latitude"], end["longitude"]
        )
    )
