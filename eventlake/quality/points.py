"""Detect coordinate outliers that would map an event to the wrong location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, struct, when

from eventlake.functions.geo import distance_km, is_point
from eventlake.models.events import read_events
from eventlake.operators.lookup import lookup

_AREA_KEY = ["state_fips", "cz_type", "cz_fips"]

# Common sign errors, mapped to the (latitude, longitude) multipliers that correct them.
SIGN_ERRORS = {
    "longitude_sign": (1, -1),
    "latitude_sign": (-1, 1),
    "both_signs": (-1, -1),
}


def find_coordinate_outliers(
    events: DataFrame, max_distance_km: float = 300.0
) -> DataFrame:
    """Return events over ``max_distance_km`` from their county's reference point, with any sign correction.

    The reference point is the center of the one-degree grid cell with the most events in the county
    (at least two). Unlike a mean, it is not skewed by the outliers being detected.
    """
    lat, lon = col("begin_lat"), col("begin_lon")
    geolocated = events.filter(is_point(lat, lon))
    cell_center = ((floor(lat) + 0.5).alias("lat"), (floor(lon) + 0.5).alias("lon"))
    reference_points = (
        geolocated.groupBy(*_AREA_KEY, *cell_center)
        .count()
        .filter(col("count") >= 2)
        .groupBy(*_AREA_KEY)
        .agg(F.min(struct(-col("count"), "lat", "lon")).alias("home"))
    )
    reference_coords = (col("home.lat"), col("home.lon"))
    corrections = [
        when(
            distance_km(lat * lat_sign, lon * lon_sign, *reference_coords)
            <= max_distance_km,
            struct(
                lit(name).alias("cause"),
                (lat * lat_sign).alias("lat"),
                (lon * lon_sign).alias("lon"),
            ),
        )
        for name, (lat_sign, lon_sign) in SIGN_ERRORS.items()
    ]
    return (
        lookup(geolocated, reference_points, _AREA_KEY, "inner")
        .withColumns(
            {
                "km_from_home": distance_km(lat, lon, *reference_coords),
                "repair": coalesce(*corrections),
            }
        )
        .filter(col("km_from_home") > max_distance_km)
        .select(
            "event_id",
            "begin_lat",
            "begin_lon",
            "km_from_home",
            coalesce("repair.cause", lit("unexplained")).alias("cause"),
            col("repair.lat").alias("repaired_lat"),
            col("repair.lon").alias("repaired_lon"),
        )
    )


def misplaced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current events that are coordinate outliers for their county, with suggested corrections."""
    return find_coordinate_outliers(
        read_events(spark, data_dir, *_AREA_KEY, "begin_lat", "begin_lon")
    )
