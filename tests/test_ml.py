"""Tests for the hotspot, forecast and topic models. The forecast is evaluated on held-out events."""

from datetime import datetime
from random import Random

import numpy as np
import pytest

from eventlake.ml import forecast, hotspots, topics
from eventlake.plain_sql import prepend_ctes
from tests.helpers import assert_rows, make_df, run_sql


@pytest.fixture(scope="module")
def events(sample):
    return run_sql(sample, prepend_ctes("FROM latest_events")).to_pandas()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_hotspot_centers_converge_and_explain_variance(spark, sample, events):
    points = events[(events.event_type == "Tornado") & events.has_point.eq(True)][
        ["begin_lat", "begin_lon"]
    ].to_numpy()
    hotspots_pdf = (
        hotspots.hotspot_centers(spark, sample)
        .toPandas()
        .sort_values(["center_lat", "center_lon"])
    )
    centers = hotspots_pdf[["center_lat", "center_lon"]].to_numpy()
    squared_distances = np.square(points[:, None] - centers).sum(axis=2)
    nearest = squared_distances.argmin(axis=1)

    assert hotspots_pdf.center_id.tolist() == list(range(1, 21))
    assert hotspots_pdf.events.tolist() == np.bincount(nearest).tolist()
    assert all(
        np.linalg.norm(points[nearest == n].mean(axis=0) - center) <= 0.1
        for n, center in enumerate(centers)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.05 * np.square(points - points.mean(axis=0)).sum()
    )


def test_each_distinct_point_is_a_center_when_fewer_points_than_clusters(spark):
    points = [(35.0, -97.0)] * 4 + [
        (35.0, -96.999),
        (35.001, -97.0),
        (0.0, 0.0),
        (None, 1.0),
    ]
    hotspots_df = hotspots.find_hotspots(
        make_df(spark, points, "begin_lat double, begin_lon double")
    )
    assert_rows(
        hotspots_df, [(1, 35.0, -97.0, 4), (2, 35.0, -96.999, 1), (3, 35.001, -97.0, 1)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample, events):
    dated_events = events.dropna(subset=["state", "begin_at"])
    years = dated_events.begin_at.dt.year
    counts = dated_events.groupby(
        ["state", years, dated_events.begin_at.dt.month]
    ).size()
    forecast_pdf = forecast.monthly_forecast(spark, sample).toPandas()
    assert_rows(
        forecast_pdf.drop(columns="forecast").itertuples(index=False),
        [
            (
                state,
                month,
                int(counts.get((state, 2024, month), 0)),
                int(counts.get((state, 2023, month), 0)),
            )
            for state in set(dated_events[years < 2024].state)
            for month in range(1, 13)
        ],
    )
    assert (forecast_pdf.forecast >= 0).all()
    assert rmse(forecast_pdf.forecast - forecast_pdf.actual) < rmse(
        forecast_pdf.year_before - forecast_pdf.actual
    )
    assert forecast_pdf.forecast.sum() == pytest.approx(
        years.between(2019, 2023).sum() / 5
    )


def test_forecast_does_not_leak_future_data(spark):
    past = [("A", datetime(2023, 5, 1)), ("B", datetime(1990, 6, 1))]
    future = [
        ("A", datetime(2024, 1, 1)),
        ("C", datetime(2024, 1, 1)),
        ("B", datetime(2030, 1, 1)),
    ]
    past_only_df, with_future_df = (
        forecast.forecast_year(
            make_df(spark, rows, "state string, begin_at timestamp_ntz"), 2024
        ).drop("actual")
        for rows in (past, past + future)
    )
    assert_rows(with_future_df, past_only_df)


def test_topic_model_recovers_themes_from_synthetic_narratives(spark):
    themes = {
        "NORTH": "snow ice sleet frost drifts plows".split(),
        "SOUTH": "heat drought dust crops wells wilted".split(),
        "COAST": "surge waves tide boats piers dunes".split(),
    }
    rng = Random(1)
    begin_at = datetime(1999, 1, 1)
    rows = [
        (
            2 * episode + copy,
            episode,
            state,
            begin_at,
            f"The storm of {state}: " + " ".join(rng.sample(words, 4)),
        )
        for episode, (state, words) in enumerate(list(themes.items()) * 60)
        for copy in range(2)
    ]
    rows += [(900, 900, "NORTH", begin_at, "1234"), (901, None, None, None, None)]
    schema = "event_id bigint, episode_id bigint, state string, begin_at timestamp_ntz, episode_narrative string"
    weights_pdf = topics.compute_topic_weights(
        make_df(spark, rows, schema), topics=3
    ).toPandas()

    assert weights_pdf.groupby("state").weight.sum().tolist() == pytest.approx(
        [1, 1, 1]
    )
    for state, words in themes.items():
        top_topic = (
            weights_pdf[weights_pdf.state == state].nlargest(1, "weight").iloc[0]
        )
        assert set(top_topic.terms.split()) <= set(words)
        assert (top_topic.narratives, top_topic.decade) == (120, 1990)
        assert top_topic.weight > 0.7 and top_topic.lift > 2


def test_topic_weights_deduplicate_narratives_and_keep_null_groups(spark):
    begin_at = datetime(1999, 1, 1)
    rows = [
        (1, "A", begin_at, "hail"),
        (1, "A", begin_at, "hail"),
        (1, "A", begin_at, "snow"),
        (None, None, None, "fog"),
    ]
    schema = "episode_id bigint, state string, begin_at timestamp_ntz, episode_narrative string"
    weight_rows = topics.compute_topic_weights(
        make_df(spark, rows, schema), topics=2
    ).collect()
    assert {(row.state, row.decade, row.narratives) for row in weight_rows} == {
        ("A", 1990, 2),
        (None, None, 1),
    }
    assert {word for row in weight_rows for word in row.terms.split()} == {
        "hail",
        "snow",
        "fog",
    }


def test_training_pass_does_not_load_model_once_per_shuffle_partition(spark, settings):
    num_partitions = 16 * spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(num_partitions)})
    # Synthetic narratives.
    rows = [
        (episode, "A", datetime(1999, 1, 1), text)
        for episode, text in enumerate(["hail fell", "deep snow"] * 50)
    ]
    schema = "episode_id bigint, state string, begin_at timestamp_ntz, episode_narrative string"
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    weight_rows = topics.compute_topic_weights(
        make_df(spark, rows, schema), topics=2
    ).collect()

    new_job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    stages = {
        tracker.getStageInfo(stage_id)
        for job_id in new_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert [row.narratives for row in weight_rows] == [100, 100]
    assert (
        num_partitions
        < sum(stage.numCompletedTasks for stage in stages if stage)
        < topics.PASSES * num_partitions
    )
