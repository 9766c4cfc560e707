"""Tornado hotspots, found by clustering event coordinates regardless of state borders."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    floor,
    lit,
    struct,
    transform,
)

from eventlake.analytics.maps import filter_valid_coordinates
from eventlake.analytics.tornadoes import TORNADO, only_tornadoes
from eventlake.models.events import read_events
from eventlake.operators.totals import literal_rows
from eventlake.storage.scratch import checkpoint, checkpoint_and_measure

# K-means iterates over grid cells of this size, which bounds its input regardless of the number of points.
CELL_DEGREES = 0.05

# Centres have converged once each is within this distance of the mean of its points.
CONVERGENCE_TOLERANCE_DEGREES = 0.05

Centre = tuple[float, float]


def find_hotspots(events: DataFrame, k: int = 20, seed: int = 1) -> DataFrame:
    """Cluster events by Euclidean distance in degrees and return ``k`` centres with their event counts.

    Returns fewer centres only if there are fewer than ``k`` distinct points. Spark ML's k-means fits the
    initial centres on grid cells; iterations over the points then refine them and add any missing ones.
    """
    points = checkpoint(
        filter_valid_coordinates(events)
        .groupBy(col("begin_lat").alias("lat"), col("begin_lon").alias("lon"))
        .agg(count("*").alias("events"))
    )
    centres, clusters = _refine_centres(
        points, _fit_initial_centres(points, k, seed), k
    )
    rows = (
        {
            "center_id": cluster.centre + 1,
            "center_lat": lat,
            "center_lon": lon,
            "events": cluster.events,
        }
        for cluster, (lat, lon) in zip(clusters, centres)
    )
    return literal_rows(
        events.sparkSession,
        rows,
        "center_id int, center_lat double, center_lon double, events bigint",
    )


def hotspot_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres of twenty tornado hotspots."""
    return find_hotspots(
        only_tornadoes(
            read_events(spark, data_dir, "begin_lat", "begin_lon", types=[TORNADO])
        )
    )


def _weighted_means() -> list:
    means = (
        (F.sum(col(axis) * col("events")) / F.sum("events")).alias(axis)
        for axis in ("lat", "lon")
    )
    return [*means, F.sum("events").alias("events")]


def _fit_initial_centres(points: DataFrame, k: int, seed: int) -> list[Centre]:
    cell_keys = (floor(col(axis) / CELL_DEGREES) for axis in ("lat", "lon"))
    cells, metrics = checkpoint_and_measure(
        points.groupBy(*cell_keys).agg(*_weighted_means()), cells=count("*")
    )
    if min(metrics["cells"], k) < 2:
        return [(0.0, 0.0)] if metrics["cells"] else []
    features = cells.withColumn("features", array_to_vector(array("lat", "lon")))
    model = KMeans(
        k=k,
        weightCol="events",
        seed=seed,
        maxIter=100,
        tol=CONVERGENCE_TOLERANCE_DEGREES / 2,
    ).fit(features)
    return sorted((float(lat), float(lon)) for lat, lon in model.clusterCenters())


def _refine_centres(
    points: DataFrame, centres: list[Centre], k: int
) -> tuple[list[Centre], list[Row]]:
    """Run Lloyd's algorithm to convergence, seeding missing centres from the clusters' furthest points."""
    clusters, added_centres = [], []
    while centres:
        clusters = _summarize_clusters(points, centres)
        max_shift = max(
            math.dist(centres[cluster.centre], (cluster.lat, cluster.lon))
            for cluster in clusters
        )
        converged = (
            max_shift <= CONVERGENCE_TOLERANCE_DEGREES
            and len(clusters) == len(centres)
            and not added_centres
        )
        outliers = sorted(
            (cluster.outlier for cluster in clusters if cluster.points > 1),
            reverse=True,
        )
        added_centres = [
            (outlier.lat, outlier.lon)
            for outlier in outliers[: k - len(clusters)]
            if outlier.square > 0
        ]
        if converged and not added_centres:
            break
        centres = sorted(
            [(cluster.lat, cluster.lon) for cluster in clusters] + added_centres
        )
    return centres, clusters


def _summarize_clusters(points: DataFrame, centres: list[Centre]) -> list[Row]:
    """Assign points to their nearest centre and return each non-empty cluster's mean and furthest point."""
    lat, lon = col("lat"), col("lon")
    squared_distances = transform(
        lit([list(centre) for centre in centres]),
        lambda centre: (lat - centre[0]) * (lat - centre[0])
        + (lon - centre[1]) * (lon - centre[1]),
    )
    min_squared_distance = array_min("squares")
    outlier = F.max(struct(min_squared_distance.alias("square"), lat, lon)).alias(
        "outlier"
    )
    clusters = (
        points.withColumn("squares", squared_distances)
        .groupBy((array_position("squares", min_squared_distance) - 1).alias("centre"))
        .agg(*_weighted_means(), count("*").alias("points"), outlier)
    )
    return sorted(clusters.collect())
