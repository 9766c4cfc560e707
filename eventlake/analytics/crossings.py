"""Clip event tracks to county boundaries.

Consecutive track points form a segment, a straight line in the longitude/latitude plane. Segments are
joined to counties on the grid cells they pass through. The sorted intersections of a segment's line with a
county's rings alternate between entry and exit (the even-odd rule), which handles holes and multipolygons.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from eventlake.analytics.maps import build_track_chunks
from eventlake.datasets import LOCATIONS
from eventlake.functions.geo import distance_km
from eventlake.operators.lookup import lookup
from eventlake.operators.totals import sum_or_zero, sum_columns
from eventlake.sources.archive import read_raw, read_table
from eventlake.storage.scratch import checkpoint_and_measure
from eventlake.tasks import repartition_without_coalescing

CELL_DEGREES = 0.5
# Minimum track length required to report a county that contains no track point.
MIN_LENGTH_KM = 0.001
# Padding on each side of a county's bounding box, so rounding errors cannot exclude a segment.
MARGIN_DEGREES = 1e-9

# A segment runs from (x, y) to (x + dx, y + dy). A track's last point has a zero-length segment.
_SEGMENT_COLUMNS = ("event_id", "index", "x", "y", "dx", "dy")


def compute_county_crossings(locations: DataFrame, outlines: DataFrame) -> DataFrame:
    """Compute the number of track ``points`` and the track's ``length_km`` per event and county.

    Anything outside all counties is reported under a null county id. Overlaps count towards each county.
    """
    counties, county_metrics = checkpoint_and_measure(
        _build_county_edges(outlines), edges=sum_or_zero(size("edges"))
    )
    cells, cell_metrics = checkpoint_and_measure(
        _index_counties_by_cell(counties), rows=count("*")
    )
    # The steps below are per segment, so this is the only segment shuffle as long as the county tables can be broadcast.
    segments = repartition_without_coalescing(
        _build_track_segments(locations), "event_id", "index"
    )
    candidates = _find_candidate_counties(
        lookup(
            _index_segments_by_cell(segments),
            cells,
            ["column", "row"],
            table_rows=cell_metrics["rows"],
        )
    )
    candidates = lookup(
        candidates, counties, ["county_id"], table_rows=county_metrics["edges"]
    )

    crossings = col("crossings")
    county_match = struct(
        "county_id",
        col("cz_name").alias("county_name"),
        "points",
        _inside_intervals(crossings).alias("spans"),
    )
    county_matches = col("visits")
    unmatched = struct(
        lit(None).cast("bigint").alias("county_id"),
        lit(None).cast("string").alias("county_name"),
        (~array_contains(county_matches["points"], 1)).cast("bigint").alias("points"),
        array(
            _make_interval(
                _covered_fraction(flatten(county_matches["spans"])), lit(1.0)
            )
        ).alias("spans"),
    )
    x, y = col("x"), col("y")
    return (
        _find_boundary_crossings(candidates)
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(collect_list(when(size(crossings) > 0, county_match)).alias("visits"))
        .select(*_SEGMENT_COLUMNS, inline(array_append(county_matches, unmatched)))
        .withColumn(
            "length_km",
            distance_km(y, x, y + col("dy"), x + col("dx"))
            * _covered_fraction(col("spans")),
        )
        .groupBy("event_id", "county_id", "county_name")
        .agg(*sum_columns("points", "length_km"))
        .filter((col("points") > 0) | (col("length_km") >= MIN_LENGTH_KM))
    )


def track_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counties crossed by each event's track, with the track length in each."""
    return compute_county_crossings(
        read_raw(spark, data_dir, LOCATIONS),
        read_table(spark, data_dir, "county_outlines"),
    )


def _build_track_segments(locations: DataFrame) -> DataFrame:
    def build_segment(start: Column, i: Column) -> Column:
        end = coalesce(get("points", i + 1), "next", start)
        deltas = (end[axis] - start[axis] for axis in ("longitude", "latitude"))
        return struct(start["index"], start["longitude"], start["latitude"], *deltas)

    return (
        build_track_chunks(locations)
        .select("event_id", inline(transform("points", build_segment)))
        .toDF(*_SEGMENT_COLUMNS)
    )


def _build_county_edges(outlines: DataFrame) -> DataFrame:
    """Build the ``edges`` of each county's rings, skipping rings with an out-of-range vertex."""

    def is_valid_ring(ring: Column) -> Column:
        return forall(
            ring,
            lambda vertex: (F.abs(vertex["lat"]) <= 90) & (F.abs(vertex["lon"]) <= 180),
        )

    def build_edges(ring: Column) -> Column:
        return transform(
            ring,
            lambda vertex, i: struct(
                vertex.alias("a"), ring[(i + 1) % size(ring)].alias("b")
            ),
        )

    all_edges = flatten(transform(F.filter("rings", is_valid_ring), build_edges)).alias(
        "edges"
    )
    return outlines.select("county_id", "cz_name", all_edges).filter(size("edges") > 0)


def _explode_cell_range(start: Column, end: Column) -> Column:
    return explode(sequence(floor(start / CELL_DEGREES), floor(end / CELL_DEGREES)))


def _index_counties_by_cell(counties: DataFrame) -> DataFrame:
    """Return one row per grid cell in each county's bounding box, along with the padded bounds."""
    for cell_col, axis, min_col, max_col in (
        ("column", "lon", "west", "east"),
        ("row", "lat", "south", "north"),
    ):
        min_coord, max_coord = (
            bound_fn(col("edges.a")[axis]) for bound_fn in (array_min, array_max)
        )
        bounds = {
            min_col: min_coord - MARGIN_DEGREES,
            max_col: max_coord + MARGIN_DEGREES,
        }
        counties = counties.withColumns(bounds).withColumn(
            cell_col, _explode_cell_range(min_coord, max_coord)
        )
    return counties.drop("cz_name", "edges")


def _index_segments_by_cell(segments: DataFrame) -> DataFrame:
    """Explode each segment into the grid cells it passes through, one grid column at a time.

    The cost scales with the segment's length rather than the area of its bounding box.
    """
    x, y, dx, dy = map(col, _SEGMENT_COLUMNS[2:])
    t_bounds = (
        coalesce(
            try_divide((col("column") + offset) * CELL_DEGREES - x, dx), lit(offset)
        )
        for offset in (0, 1)
    )
    return segments.withColumn("column", _explode_cell_range(x, x + dx)).withColumn(
        "row", _explode_cell_range(*(y + dy * _clamp_fraction(t) for t in t_bounds))
    )


def _find_candidate_counties(cell_matches: DataFrame) -> DataFrame:
    """Return the distinct segment-county pairs whose bounding boxes overlap.

    Other rows get a null county id, so no segment is dropped.
    """
    overlaps = lit(True)
    for start_col, delta_col, min_col, max_col in (
        ("x", "dx", "west", "east"),
        ("y", "dy", "south", "north"),
    ):
        endpoints = col(start_col), col(start_col) + col(delta_col)
        overlaps &= (greatest(*endpoints) >= col(min_col)) & (
            least(*endpoints) <= col(max_col)
        )
    return cell_matches.select(
        *_SEGMENT_COLUMNS, when(overlaps, col("county_id")).alias("county_id")
    ).distinct()


def _find_boundary_crossings(candidates: DataFrame) -> DataFrame:
    """Find the sorted entry and exit ``crossings`` per segment and county, as fractions of the segment.

    If ray casting along the segment's line puts its start inside the county, ``points`` is 1 and the first crossing is 0.
    A vertex on the line counts as lying on one side of it, so a ring is always crossed an even number of times.
    """
    x, y, dy = col("x"), col("y"), col("dy")
    dx = when((col("dx") == 0) & (dy == 0), 1.0).otherwise(col("dx"))

    def cross_product(vertex: Column) -> Column:
        return (vertex["lat"] - y) * dx - (vertex["lon"] - x) * dy

    def project(vertex: Column) -> Column:
        return ((vertex["lon"] - x) * dx + (vertex["lat"] - y) * dy) / (
            dx * dx + dy * dy
        )

    a = col("edge.a")
    b = col("edge.b")
    t = col("at")
    crosses_edge = (cross_product(a) > 0) != (cross_product(b) > 0)
    crossing = (project(a) * cross_product(b) - project(b) * cross_product(a)) / (
        cross_product(b) - cross_product(a)
    )
    starts_inside = count_if(t <= 0) % 2
    segment_crossings = sort_array(collect_list(when((t > 0) & (t < 1), t)))
    all_crossings = when(
        starts_inside == 1, array_prepend(segment_crossings, 0.0)
    ).otherwise(segment_crossings)
    # Explode before filtering: Spark uses codegen for row filters but interprets array filters.
    # Always keep the first edge so the segment is not dropped.
    return (
        candidates.select(
            *_SEGMENT_COLUMNS,
            "county_id",
            "cz_name",
            posexplode_outer("edges").alias("number", "edge")
        )
        .filter(crosses_edge | (zeroifnull("number") == 0))
        .withColumn("at", when(crosses_edge, crossing))
        .groupBy(*_SEGMENT_COLUMNS, "county_id", "cz_name")
        .agg(starts_inside.alias("points"), all_crossings.alias("crossings"))
    )


def _inside_intervals(crossings: Column) -> Column:
    """Pair each entry crossing with the next exit to get the sub-intervals of [0, 1] inside the county."""
    entries = F.filter(crossings, lambda _, i: i % 2 == 0)
    return transform(
        entries,
        lambda entry, i: _make_interval(
            entry, coalesce(get(crossings, 2 * i + 1), lit(1.0))
        ),
    )


def _covered_fraction(intervals: Column) -> Column:
    """Return the fraction of the segment covered by the union of the intervals."""

    def merge_interval(acc: Column, interval: Column) -> Column:
        max_end = greatest(acc[1], interval["end"])
        return array(acc[0] + max_end - greatest(acc[1], interval["start"]), max_end)

    return aggregate(sort_array(intervals), array(lit(0.0), lit(0.0)), merge_interval)[
        0
    ]


def _make_interval(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _clamp_fraction(fraction: Column) -> Column:
    return least(greatest(fraction, lit(0.0)), lit(1.0))
