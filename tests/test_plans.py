"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from eventlake.analytics import maps, regions, storms, trends
from eventlake.datasets import DETAILS
from eventlake.ingest.manifest import manifest_pending
from eventlake.ingest.merge import merge
from eventlake.models.events import get_current_events_with_releases
from eventlake.models.releases import release_diff
from eventlake.models.staging import stage_details
from eventlake.operators.lookup import BROADCAST_ROWS, lookup
from eventlake.quality.expectations import check_not_null
from eventlake.sources.archive import read_raw, read_table
from eventlake.sources.listing import listing_extract


@pytest.fixture
def plan(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.collect()
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def parse_scanned_columns(plan_text: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)", plan_text)
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, plan, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    assert "Not(EqualTo(downloaded,true))" in plan(manifest_pending(spark, sample))
    assert parse_scanned_columns(plan(check_not_null(spark, sample))) == [
        {"event_id", "begin_date_time", "event_type"}
    ]
    required_columns = {
        "event_id",
        "source_file",
        "line_no",
        "state",
        "event_type",
        "begin_date_time",
        "begin_yearmonth",
    }
    assert parse_scanned_columns(plan(trends.seasonality_matrix(spark, sample))) == [
        required_columns
    ]


def test_staging_uses_one_codegen_stage_within_jit_size_limit(spark, sample, plan):
    (max_method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", plan(stage_details(spark, sample), "codegen")
    )
    assert int(max_method_size) < 8000


def test_load_time_filter_is_pushed_down_through_staging(spark, sample, plan, settings):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    recent_df = stage_details(spark, sample).where(
        "etl_inserted_at > TIMESTAMP_NTZ '2025-01-01'"
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(etl_inserted_at", plan(recent_df)
    )


def test_current_events_use_one_scan_and_one_shuffle(spark, sample, plan):
    plan_text = plan(get_current_events_with_releases(read_raw(spark, sample, DETAILS)))
    assert (
        len(parse_scanned_columns(plan_text)),
        plan_text.count("Exchange"),
        plan_text.count("Join"),
    ) == (1, 1, 0)


def test_merge_shuffles_update_candidates_once_for_all_windows(spark, sample, plan):
    merged_df = merge(
        read_table(spark, sample, "file_tracker"),
        read_table(spark, sample, "discovered_files"),
    )
    assert plan(merged_df).count("Exchange hashpartitioning") <= 7


def test_pages_are_parsed_without_python_udfs(spark, sample, plan):
    assert not re.search(
        "Python|MapInArrow|Pandas", plan(listing_extract(spark, sample))
    )


@pytest.mark.parametrize(
    "query",
    [
        regions.costliest_events,
        maps.map_point_sample,
        maps.event_tracks,
        storms.peak_concurrent_events,
        release_diff,
    ],
)
def test_table_is_scanned_once_across_plan_branches(spark, sample, plan, query):
    assert len(parse_scanned_columns(plan(query(spark, sample)))) == 1


@pytest.mark.parametrize("query", [regions.costliest_events, maps.map_point_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, sample, plan, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan(query(spark, sample)))


@pytest.mark.parametrize(
    ("counted", "broadcast"), [(None, False), (3, True), (BROADCAST_ROWS + 1, False)]
)
def test_lookup_broadcasts_only_when_row_count_is_known_and_small(
    spark, plan, counted, broadcast
):
    assert (
        "Broadcast"
        in plan(lookup(spark.range(9), spark.range(3), ["id"], table_rows=counted))
    ) == broadcast


def test_lookup_uses_skew_join_when_joining_aggregate_on_hot_key(spark, plan, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    skewed_df = spark.range(120_000, numPartitions=8).withColumn("key", key)
    joined_df = lookup(
        skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
    )
    assert "skew=true" in plan(
        joined_df.groupBy("key").agg(F.sum(col("last") - col("id")))
    )
