"""Tests comparing the generic operators with brute-force implementations on multi-partition data."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from eventlake.operators.clusters import cluster_points
from eventlake.operators.components import connected_components
from eventlake.operators.lookup import lookup, salted_join, semi_join, anti_join
from eventlake.operators.nearby import summarize_preceding
from eventlake.operators.running import exact_percentiles, running_total
from tests import brute_force
from tests.helpers import assert_rows, make_df

# Synthetic storm centers: inland, on the antimeridian, at the pole, and where grid cell indices change sign.
CENTRES = ((35.0, -97.0), (-10.0, 180.0), (89.9, 0.0), (0.0, 90.0))


@pytest.fixture
def uncoalesced(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_random_points(
    rng: Random, count: int, degrees: float, seconds: int
) -> list[tuple[float, float, int]]:
    points = []
    for _ in range(count):
        lat, lon = (
            center + rng.uniform(-degrees, degrees) for center in rng.choice(CENTRES)
        )
        points.append(
            (
                min(lat, 90.0),
                (lon + 180) % 360 - 180,
                rng.randrange(-seconds, seconds, 300),
            )
        )
    return points + rng.choices(points, k=count // 4)


def test_null_join_keys_match_only_when_enabled(spark):
    left_df = make_df(
        spark, [("a", 1), ("a", 1), ("a", None), ("b", 1)], "k string, n int"
    )
    right_df = make_df(
        spark, [("a", 1, "x"), ("a", None, "y")], "k string, n int, v string"
    )
    non_null_key_rows = [("a", 1, "x"), ("a", 1, "x"), ("b", 1, None)]
    assert_rows(
        lookup(left_df, right_df, ["k", "n"]), [*non_null_key_rows, ("a", None, None)]
    )
    assert_rows(
        lookup(left_df, right_df, ["k", "n"], nulls_match=True),
        [*non_null_key_rows, ("a", None, "y")],
    )
    assert_rows(semi_join(left_df, right_df, ["k", "n"]), [("a", 1), ("a", 1)])
    assert_rows(anti_join(left_df, right_df, ["k", "n"]), [("a", None), ("b", 1)])


def test_salted_join_keeps_all_matches_and_balances_partitions(spark):
    left_df = spark.range(3000).select(
        when(col("id") < 2000, 0).otherwise(col("id")).alias("k"), "id"
    )
    right_df = spark.range(100).select(
        when(col("id") < 99, 0).otherwise(2500).cast("bigint").alias("k")
    )
    partition_sizes = (
        salted_join(left_df, right_df, "k", 1000)
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.sum() == 2000 * 99 + 1
    assert (
        len(partition_sizes) == 8
        and partition_sizes.max() < 1.6 * partition_sizes.mean()
    )


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(make_df(spark, [], "k int"), make_df(spark, [], "k bigint"), ["k"])


@pytest.mark.parametrize("known_blocks", [True, False])
def test_running_totals_accumulate_across_blocks(spark, uncoalesced, known_blocks):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), order, rng.randrange(-5, 9))
        for order in range(-150, 150)
    ]
    block = floor(col("o") / 16) if known_blocks else None
    totals_df = running_total(
        make_df(spark, rows, "k string, o int, v bigint"), ["k"], "o", "v", block
    )

    def sum_for_key(key: str | None, upper_bound: float = np.inf) -> int:
        return sum(
            value
            for row_key, order, value in rows
            if row_key == key and order < upper_bound
        )

    assert_rows(
        totals_df,
        [
            (key, order, value, sum_for_key(key, order), sum_for_key(key))
            for key, order, value in rows
        ],
    )


def test_exact_percentiles_match_numpy(spark, uncoalesced):
    rng = Random(2)
    groups = {
        "hot": [rng.randrange(200) / 4 for _ in range(1000)],
        "one": [3.0],
        "two": [1.0, 2.0],
        None: [7.0] * 5,
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.937, "most": 1.0}
    expected = [
        (key, *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
    ]
    assert_rows(
        exact_percentiles(
            make_df(spark, rows, "k string, v double"), ["k"], "v", quantiles
        ),
        expected,
    )


def test_connected_components_span_partitions(spark, uncoalesced):
    rng = Random(3)
    ids = rng.sample(range(-(10**12), 10**12), 2600)
    chain = list(zip(ids[:1000], ids[1:1001]))
    star = [(ids[1001], leaf) for leaf in ids[1002:2000]]
    sparse = [tuple(rng.choices(ids[2000:], k=2)) for _ in range(300)]
    edges = [*chain, *star, *sparse, *sparse[:20], (5, 5)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, edges, "a bigint, b bigint"), edges_per_merge=400
    )
    assert_rows(components_df, expected.items())


@pytest.mark.parametrize("direct_comparisons", [4096, 2])
def test_cluster_points_matches_brute_force(spark, direct_comparisons):
    rng = Random(4)
    centers = generate_random_points(rng, 130, degrees=0.7, seconds=4500)
    points = [
        (min(lat + rng.uniform(0, 0.04), 90.0), lon, t + rng.choice([0, 0, 1, 300]))
        for lat, lon, t in centers * 3
    ]
    points += points[:40]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(points), 2)
        if abs(a[2] - b[2]) <= 1800 and brute_force.distance_km(*a[:2], *b[:2]) <= 20
    ]
    cluster_by_point = brute_force.components(range(len(points)), edges)
    cluster_sizes = Counter(cluster_by_point.values())
    assert 20 < len(cluster_sizes) < 120

    points_df = make_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "id bigint, lat double, lon double, t bigint",
    )
    clusters_df = cluster_points(points_df, 20, 1800, direct_comparisons)
    assert_rows(
        clusters_df,
        [
            (point_id, cluster_id, cluster_sizes[cluster_id])
            for point_id, cluster_id in cluster_by_point.items()
        ],
    )


@pytest.mark.parametrize("direct_sites", [256, 2])
def test_summarize_preceding_matches_brute_force(spark, direct_sites):
    rng = Random(5)
    reports = [
        (*point, rng.choice([None, rng.random()]))
        for point in generate_random_points(rng, 1500, 0.25, 3600)
    ]
    query_points = [*generate_random_points(rng, 100, 0.5, 6000), reports[0][:3]]
    expected = []
    for lat, lon, t in query_points:
        recent = [report for report in reports if 0 <= t - report[2] <= 3600]
        nearby = [
            (km, report)
            for report in recent
            if (km := brute_force.distance_km(lat, lon, *report[:2])) <= 25
        ]
        values = [report[3] for _, report in nearby if report[3] is not None]
        nearest_km = min((km for km, _ in nearby), default=None)
        earliest_time = min((report[2] for _, report in nearby), default=None)
        expected.append(
            (
                lat,
                lon,
                t,
                len(nearby),
                max(values, default=None),
                nearest_km,
                earliest_time,
            )
        )

    point_schema = "lat double, lon double, t bigint"
    input_dfs = make_df(spark, query_points, point_schema), make_df(
        spark, reports, f"{point_schema}, value double"
    )
    assert_rows(summarize_preceding(*input_dfs, 25, 3600, direct_sites), expected)
