"""Test that approximate aggregates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from eventlake.analytics import estimates, maps
from eventlake.plain_sql import prepend_ctes
from tests.helpers import assert_rows, run_sql, to_tuples

EXACT_DISTINCT_COUNTS_SQL = """
    SELECT ['state_year', 'state', 'year', 'all'][grouping(state, year) + 1], state, year,
           count(*), count(DISTINCT episode_id), count(DISTINCT event_id)
    FROM staged_details GROUP BY CUBE (state, year)
"""
GEOLOCATED_EVENTS_SQL = """
    SELECT event_id, state, event_type, begin_lat, begin_lon
    FROM latest_events WHERE has_point AND state IS NOT NULL
"""


def test_distinct_counts_are_within_five_percent(spark, archive):
    exact_counts = {
        row[:3]: row[3:]
        for row in to_tuples(run_sql(archive, prepend_ctes(EXACT_DISTINCT_COUNTS_SQL)))
    }
    actual = to_tuples(estimates.approx_distinct_episodes(spark, archive))
    assert_rows(
        [row[:4] for row in actual],
        [(*group, counts[0]) for group, counts in exact_counts.items()],
    )
    for row in actual:
        for estimate, exact in zip(row[4:], exact_counts[row[:3]][1:]):
            assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_quantile_rank_error_is_within_one_percent(spark):
    event_type_col = (
        when(col("id") < 1, "single")
        .when(col("id") < 9, "few")
        .when(col("id") > 20, "many")
    )
    damage_col = F.pow(1.0001, pmod(xxhash64("id"), lit(200_000))).cast("bigint") - 1
    events_df = spark.range(60_000, numPartitions=7).select(
        event_type_col.alias("event_type"), damage_col.alias("damage")
    )
    damage_by_type = defaultdict(list)
    for event_type, amount in sorted(
        to_tuples(events_df.filter("event_type IS NOT NULL AND damage > 0"))
    ):
        damage_by_type[event_type].append(amount)

    actual = to_tuples(estimates.estimate_damage_quantiles(events_df))
    assert_rows(
        [row[:3] for row in actual],
        [
            (event_type, len(values), values[-1])
            for event_type, values in damage_by_type.items()
        ],
    )
    for event_type, count, _, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(estimates.QUANTILES.values(), quantiles):
            assert (
                bisect_left(damage_by_type[event_type], estimate) / count
                <= probability + 0.01
            )
            assert (
                bisect_right(damage_by_type[event_type], estimate) / count
                >= probability - 0.01
            )


def test_stratified_sample_is_unbiased_with_correct_sizes_and_weights(spark, archive):
    events = to_tuples(run_sql(archive, prepend_ctes(GEOLOCATED_EVENTS_SQL)))
    state_counts = Counter(event[1] for event in events)
    sample = {
        row[:5]: row[5] for row in to_tuples(maps.map_point_sample(spark, archive))
    }

    assert set(sample) <= set(events)
    assert Counter(event[1] for event in sample) == {
        state: min(50, count) for state, count in state_counts.items()
    }
    assert all(
        weight == state_counts[event[1]] / min(50, state_counts[event[1]])
        for event, weight in sample.items()
    )
    for sorted_events in (
        sorted(events),
        sorted(events, key=lambda event: (event[3], event[0])),
    ):
        ranks, percentile_ranks = Counter(), []
        for event in sorted_events:
            ranks[event[1]] += 1
            if event in sample:
                percentile_ranks.append(
                    (ranks[event[1]] - 0.5) / state_counts[event[1]]
                )
        assert abs(
            sum(percentile_ranks) / len(percentile_ranks) - 0.5
        ) <= 1.5 / math.sqrt(len(percentile_ranks))


def test_sample_is_independent_of_row_order(spark):
    constant_columns = {
        "state": lit("A"),
        "event_type": lit("Hail"),
        "begin_lat": lit(1.0),
        "begin_lon": lit(1.0),
    }
    events_df = spark.range(500).toDF("event_id").withColumns(constant_columns)
    assert_rows(
        maps.sample_points(events_df.repartition(3)), maps.sample_points(events_df)
    )
