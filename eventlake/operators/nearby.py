"""Exact spatiotemporal range aggregates over the reports near and shortly before each probe (query point).

Probes are joined to grid cells rather than individual reports. Cells fully in range contribute their
precomputed aggregates, and cells fully out of range are pruned. Only cells that cross the range boundary
or may hold the nearest report are expanded: into reports if small, otherwise into child cells.

Candidate cells are selected once per probe cell. The two fan-out joins, to candidate cells and to
individual reports, are salted by output size to spread dense regions across tasks.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, sqrt, struct, when

from eventlake.functions.geo import arc_km
from eventlake.operators.grid import (
    MAX_LEVEL,
    SITE_COLUMNS,
    SPATIAL_COLUMNS,
    Grid,
    max_squared_chord,
    min_squared_chord,
    add_cartesian_coordinates,
    squared_chord,
)
from eventlake.operators.lookup import lookup, salted_join
from eventlake.storage.scratch import checkpoint, checkpoint_and_measure

# Comparing a probe with this many sites costs about as much as subdividing their cell once more.
MAX_DIRECT_SITES = 1024
COMPARISONS_PER_SALT = 1_000_000


def summarize_preceding(
    probes: DataFrame,
    reports: DataFrame,
    km: float,
    seconds: int,
    max_direct_sites: int = MAX_DIRECT_SITES,
) -> DataFrame:
    """Aggregate the reports within ``km`` of each probe and 0 to ``seconds`` before it.

    Both inputs need ``lat, lon, t``, and reports also need ``value``. Returns the probes with the count
    of matching ``reports``, their maximum ``value``, their ``nearest_km`` and their ``earliest`` time.
    Both inputs are read several times, so checkpoint them if they are expensive to compute.
    """
    grid = Grid(km, seconds)
    aggregates = (F.sum("reports").alias("reports"), F.max("value").alias("value"))
    probes = add_cartesian_coordinates(probes)
    sites = (
        add_cartesian_coordinates(reports)
        .withColumn("reports", lit(1))
        .groupBy(*SITE_COLUMNS)
        .agg(*aggregates)
    )

    a, b = col("a"), col("b")
    in_range = (a["t"] - b["t"]).between(0, seconds) & grid.reaches(squared_chord(a, b))
    pairs = _find_candidate_cells(
        grid, probes.select(*SITE_COLUMNS).distinct(), grid.boxes(sites, 0, *aggregates)
    )
    pairs = pairs.withColumn("counted", lit(False))

    partial_aggregates = []
    for level in count():
        compare_directly = (b["sites"] <= max_direct_sites) | (level == MAX_LEVEL)
        pairs, metrics = checkpoint_and_measure(
            _classify_cells(grid, pairs, in_range),
            crowded=count_if(col("open") & ~compare_directly),
        )
        partial_aggregates.append(
            _compute_contributions(
                pairs.filter(col("inside") & ~col("counted")), b["lo"]["t"]
            )
        )

        pairs_to_expand = pairs.filter("open").select(
            "a", "b", col("inside").alias("counted")
        )
        indexed_sites = sites.select(
            grid.cell(level).alias("cell"), struct("*").alias("b")
        )
        direct_pairs = pairs_to_expand.filter(compare_directly).select(
            "a", "b.cell", "counted"
        )
        site_pairs = salted_join(
            direct_pairs, indexed_sites, "cell", COMPARISONS_PER_SALT
        )
        partial_aggregates.append(
            _compute_contributions(site_pairs.filter(in_range), b["t"])
        )
        if not metrics["crowded"]:
            break
        dense_pairs = pairs_to_expand.filter(~compare_directly)
        sites = grid.sites_in(sites, level, dense_pairs.select("b.cell"))
        pairs = grid.with_children(
            dense_pairs, "b", grid.boxes(sites, level + 1, *aggregates)
        )

    nearest_km = arc_km(sqrt(F.min("nearest"))).alias("nearest_km")
    summaries = (
        reduce(DataFrame.unionByName, partial_aggregates)
        .groupBy(*SITE_COLUMNS)
        .agg(*aggregates, nearest_km, F.min("earliest").alias("earliest"))
    )
    return (
        lookup(probes, summaries, SITE_COLUMNS)
        .drop(*SPATIAL_COLUMNS)
        .fillna(0, ["reports"])
    )


def _find_candidate_cells(grid: Grid, probes: DataFrame, boxes: DataFrame) -> DataFrame:
    """Pair each probe ``a`` with the boxes ``b`` in range of any part of its cell's bounding box."""
    a, b = col("a"), col("b")
    in_time_range = (b["lo"]["t"] <= a["hi"]["t"]) & (
        b["hi"]["t"] >= a["lo"]["t"] - grid.seconds
    )
    in_spatial_range = grid.reaches(min_squared_chord(a["lo"], a["hi"], b))
    candidates = grid.pair_up(grid.boxes(probes, 0).toDF("a"), a["lo"], a["hi"], boxes)
    candidates = checkpoint(
        candidates.filter(in_time_range & in_spatial_range).select("a.cell", "b")
    )
    return salted_join(
        probes.select(grid.cell(0).alias("cell"), struct("*").alias("a")),
        candidates,
        "cell",
    ).drop("cell")


def _classify_cells(grid: Grid, pairs: DataFrame, sample_in_range: Column) -> DataFrame:
    """Keep cells overlapping their probe's range; flag those fully ``inside`` and those to expand (``open``)."""
    a, b = col("a"), col("b")
    start, end = a["t"] - grid.seconds, a["t"]
    min_distance_sq = min_squared_chord(a, a, b)
    overlaps = (
        (b["lo"]["t"] <= end) & (b["hi"]["t"] >= start) & grid.reaches(min_distance_sq)
    )
    is_contained = (
        (b["lo"]["t"] >= start)
        & (b["hi"]["t"] <= end)
        & grid.reaches(max_squared_chord(a, b))
    )
    probe_window = Window.partitionBy(*(a[axis] for axis in SITE_COLUMNS))
    nearest_sample_distance_sq = F.min(when(sample_in_range, squared_chord(a, b))).over(
        probe_window
    )
    return pairs.filter(overlaps).withColumns(
        {
            "inside": is_contained,
            "open": ~is_contained | (min_distance_sq <= nearest_sample_distance_sq),
        }
    )


def _compute_contributions(pairs: DataFrame, earliest_time: Column) -> DataFrame:
    """Partially aggregate the in-range cells or sites ``b`` per probe. Only counts are sensitive to duplicates."""
    return pairs.groupBy(*(f"a.{axis}" for axis in SITE_COLUMNS)).agg(
        F.sum(when(~col("counted"), col("b.reports"))).alias("reports"),
        F.max("b.value").alias("value"),
        F.min(squared_chord(col("a"), col("b"))).alias("nearest"),
        F.min(earliest_time).alias("earliest"),
    )
