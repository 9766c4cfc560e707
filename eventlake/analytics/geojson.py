"""Export events as newline-delimited GeoJSON features for mapping tools, partitioned by state.

Each export is written to a new directory and then published with an atomic commit, so readers always see
a complete export, either the old one or the new one.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    flatten,
    format_string,
    from_json,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from eventlake.analytics.maps import build_track_chunks
from eventlake.datasets import LOCATIONS
from eventlake.functions.geo import is_point
from eventlake.models.events import read_events
from eventlake.sources.archive import read_raw
from eventlake.storage.scratch import work_folder
from eventlake.storage.store import Store

PROPERTIES = {
    "event_id": "bigint",
    "state_fips": "int",
    "event_type": "string",
    "begin_at": "timestamp_ntz",
    "deaths": "bigint",
    "damage": "bigint",
    "event_narrative": "string",
}
ENDPOINT_COLUMNS = ("begin_lat", "begin_lon", "end_lat", "end_lon")


def build_features(events: DataFrame, locations: DataFrame) -> DataFrame:
    """Return ``state_fips`` and a GeoJSON ``feature`` for each event.

    The geometry is the event's track, falling back to its valid begin and end points, or null if it has none.
    """
    ordered_points = flatten(
        sort_array(collect_list(struct("stretch", "points")))["points"]
    )
    track = transform(
        ordered_points, lambda point: array(point["longitude"], point["latitude"])
    )
    tracks = build_track_chunks(locations).groupBy("event_id").agg(track.alias("track"))

    raw_positions = col("visited")
    positions = col("positions")
    endpoints = array_compact(array(_position("begin"), _position("end")))
    geometry = (
        when(size(positions) > 1, _geometry_json("LineString", positions))
        .when(size(positions) == 1, _geometry_json("Point", get(positions, 0)))
        .otherwise("null")
    )
    properties = to_json(struct(*PROPERTIES), {"ignoreNullFields": "false"})
    feature = format_string(
        '{"type":"Feature","geometry":%s,"properties":%s}', geometry, properties
    )
    # Use a sort-merge join: both sides have one row per event and are already partitioned by the join key.
    return (
        events.join(tracks.hint("merge"), "event_id", "left")
        .withColumn("visited", coalesce("track", endpoints))
        .withColumn(
            "positions",
            F.filter(
                raw_positions,
                lambda position, i: ~position.eqNullSafe(get(raw_positions, i - 1)),
            ),
        )
        .select("state_fips", feature.alias("feature"))
    )


def export_geojson(events: DataFrame, locations: DataFrame, location: str) -> str:
    """Replace the export at ``location`` and return the directory containing its ``state_fips=N`` partitions."""
    txn = Store(events.sparkSession, location).begin()
    output_dir = f"{txn.store.root}/features/{txn.version + 1:06d}-{uuid4().hex[:12]}"
    build_features(events, locations).hint("rebalance", "state_fips").write.partitionBy(
        "state_fips"
    ).text(output_dir)
    txn.commit(features=output_dir)
    return output_dir


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read the current export as one row per feature, with its properties, ``geometry_type``, ``lons`` and ``lats``."""
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in PROPERTIES.items())
    schema = f"geometry struct<type: string, coordinates: string>, properties struct<{fields}>"
    lines = spark.read.text(
        Store(spark, location).snapshot().notes["features"], recursiveFileLookup=True
    )
    parsed = lines.select(
        inline(array(from_json("value", schema, {"mode": "FAILFAST"})))
    )

    geometry_type = col("geometry.type")
    coordinates = coalesce("geometry.coordinates", lit("[]"))
    positions_json = when(
        geometry_type == "Point", format_string("[%s]", coordinates)
    ).otherwise(coordinates)
    return parsed.withColumn(
        "positions", from_json(positions_json, "array<array<double>>")
    ).select(
        "properties.*",
        geometry_type.alias("geometry_type"),
        transform("positions", lambda position: position[0]).alias("lons"),
        transform("positions", lambda position: position[1]).alias("lats"),
    )


def export_map_features(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Export all current events as GeoJSON, then read back and return the exported features."""
    location = location or work_folder(spark, "export")
    export_geojson(
        read_events(spark, data_dir, *PROPERTIES, *ENDPOINT_COLUMNS),
        read_raw(spark, data_dir, LOCATIONS),
        location,
    )
    return read_export(spark, location)


def _position(prefix: str) -> Column:
    lat = col(f"{prefix}_lat")
    lon = col(f"{prefix}_lon")
    return when(is_point(lat, lon), array(lon, lat))


def _geometry_json(geometry_type: str, coordinates: Column) -> Column:
    return to_json(
        struct(lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )
