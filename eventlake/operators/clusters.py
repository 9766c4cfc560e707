"""Exact spatiotemporal single-linkage clustering without enumerating all neighbour pairs.

All sites in a level-0 cell are neighbours, so cells form the graph nodes, and *one* neighbour pair
is enough to link two cells. Their sample sites often provide that pair, and their bounding boxes
often rule one out. Otherwise, small cells are compared pairwise by site. Most dense cells are
transitively connected by then; the rest are subdivided until their connectivity is resolved.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    when,
)

from eventlake.operators.components import compose_components, connected_components
from eventlake.operators.grid import (
    MAX_LEVEL,
    SITE_COLUMNS,
    Grid,
    min_squared_chord,
    add_cartesian_coordinates,
    squared_chord,
)
from eventlake.operators.lookup import lookup
from eventlake.storage.scratch import checkpoint, checkpoint_and_measure

# Cell pairs that need more pairwise site comparisons than this are subdivided instead.
MAX_DIRECT_COMPARISONS = 4096


def cluster_points(
    points: DataFrame,
    km: float,
    seconds: int,
    max_direct_comparisons: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Cluster points ``id, lat, lon, t`` and return each ``id`` with its cluster's minimum id and size.

    Points are neighbours if they are at most ``km`` and at most ``seconds`` apart.
    """
    grid = Grid(km, seconds)
    points = checkpoint(add_cartesian_coordinates(points).select("id", *SITE_COLUMNS))
    boxes = checkpoint(grid.boxes(points, 0, F.min("id").alias("node")))
    components = _connect_cells(
        grid, points.select(*SITE_COLUMNS).distinct(), boxes, max_direct_comparisons
    )

    cells = lookup(boxes.select("box.*"), components, ["node"]).select(
        "cell", "sites", coalesce("component", "node").alias("cluster_id")
    )
    cluster_sizes = cells.groupBy("cluster_id").agg(
        F.sum("sites").alias("cluster_size")
    )
    cells = lookup(cells, cluster_sizes, ["cluster_id"])
    clustered_df = lookup(points.withColumn("cell", grid.cell(0)), cells, ["cell"])
    return clustered_df.select("id", "cluster_id", "cluster_size")


def _connect_cells(
    grid: Grid, sites: DataFrame, boxes: DataFrame, max_direct_comparisons: int
) -> DataFrame:
    """Return the ``node`` and ``component`` of every level-0 cell that is linked to another."""
    a, b = col("a"), col("b")
    are_neighbours = (F.abs(a["t"] - b["t"]) <= grid.seconds) & grid.reaches(
        squared_chord(a, b)
    )
    time_gap = greatest(a["lo"]["t"] - b["hi"]["t"], b["lo"]["t"] - a["hi"]["t"])
    bounds_in_range = (time_gap <= grid.seconds) & grid.reaches(
        min_squared_chord(a["lo"], a["hi"], b)
    )

    endpoints = {"node_a": a["node"], "node_b": b["node"]}
    pairs = grid.pair_up(boxes.toDF("a"), a["lo"], a["hi"], boxes)
    pairs = pairs.filter((a["cell"] > b["cell"]) & bounds_in_range).withColumns(
        endpoints
    )
    components = None
    for level in count():
        compare_directly = (a["sites"] <= max_direct_comparisons / b["sites"]) | (
            level == MAX_LEVEL
        )
        pairs, metrics = checkpoint_and_measure(
            pairs.withColumn(
                "next",
                when(are_neighbours, "link")
                .when(compare_directly, "compare")
                .otherwise("split"),
            ),
            crowded=count_if(col("next") == "split"),
        )
        linked_pairs, direct_pairs, dense_pairs = (
            pairs.filter(col("next") == action)
            for action in ("link", "compare", "split")
        )
        for side in "ab":
            direct_pairs = grid.with_sites(direct_pairs, side, sites, level)
        edges = (
            linked_pairs.select(*endpoints)
            .union(direct_pairs.filter(are_neighbours).select(*endpoints))
            .distinct()
        )
        new_components = connected_components(edges.toDF("a", "b"))
        components = (
            checkpoint(compose_components(components, new_components))
            if level
            else new_components
        )
        if not metrics["crowded"]:
            return components

        pairs, metrics = checkpoint_and_measure(
            _filter_unconnected_pairs(dense_pairs, components), pairs=F.count("*")
        )
        if not metrics["pairs"]:
            return components
        cells = pairs.select(explode(array(a["cell"], b["cell"])).alias("cell"))
        sites = grid.sites_in(sites, level, cells)
        child_boxes = grid.boxes(sites, level + 1)
        for side in "ab":
            pairs = grid.with_children(pairs, side, child_boxes).filter(bounds_in_range)


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("node_a", "node_b"):
        pairs = lookup(pairs, components.toDF(endpoint, "component"), [endpoint])
        pairs = pairs.withColumn(endpoint, coalesce("component", endpoint)).drop(
            "component"
        )
    return pairs.filter(col("node_a") != col("node_b"))
