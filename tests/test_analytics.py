"""Edge-case tests for the analytics queries, with hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

from eventlake.analytics import maps, storms, trends
from eventlake.models.events import get_current_events_by_type
from eventlake.models.releases import compare_releases
from tests.helpers import assert_rows, make_df, make_raw_records

START_TIME = datetime(1999, 12, 31, 5)
KM_PER_DEGREE = math.pi * 6371 / 180


def hours_after_start(hours: float) -> datetime:
    return START_TIME + timedelta(hours=hours)


def test_events_sharing_an_interval_endpoint_are_concurrent(spark):
    intervals = [(0, 48), (48, 50), (48, 48), (100, 101), (100, 101), (7, 6)]
    rows = [
        ("A", hours_after_start(begin), hours_after_start(end))
        for begin, end in intervals
    ]
    events_df = make_df(
        spark, rows, "state string, begin_at timestamp_ntz, end_at timestamp_ntz"
    )
    assert_rows(
        storms.compute_concurrency(events_df),
        [("A", 5, 3, hours_after_start(48), 51 * 3600)],
    )


def test_tracks_allow_arbitrary_indexes_and_use_only_latest_release(spark):
    def make_location_records(
        file: str, event_id: int, latitudes: dict[int, float]
    ) -> list[dict]:
        common_fields = {"event_id": event_id, "longitude": 0}
        return make_raw_records(
            (
                common_fields | {"location_index": index, "latitude": lat}
                for index, lat in latitudes.items()
            ),
            file,
        )

    rows = make_location_records("a", 1, {70_000: 12, -5: 10, 3: 11, 2**31 - 1: 11})
    rows += make_location_records("b", 2, {1: 10}) + make_location_records(
        "c", 2, {1: 0}
    )
    tracks_df = maps.tracks(make_df(spark, rows, "raw_locations"))
    assert_rows(
        tracks_df.select("event_id", "points", "length_km"), [(1, 4, 3 * KM_PER_DEGREE)]
    )


def test_recurrence_breaks_streak_ties_by_earliest_start(spark):
    rows = [("A", "Hail", hours_after_start(24 * day)) for day in (0, 0, 1, 5, 6, 10)]
    events_df = make_df(
        spark, rows, "state string, event_type string, begin_at timestamp_ntz"
    )
    start_date = START_TIME.date()
    assert_rows(
        trends.compute_recurrence(events_df),
        [("A", "Hail", 5, start_date, date(2000, 1, 10), 2.5, 4, 2, start_date)],
    )


def test_event_type_filter_applies_to_latest_version(spark):
    rows = make_raw_records(
        [
            {"event_id": 1, "event_type": "Tornado"},
            {"event_id": 2, "event_type": "Hail"},
        ],
        "a",
    )
    rows += make_raw_records(
        [
            {"event_id": 1, "event_type": "Hail"},
            {"event_id": 2, "event_type": "Tornado", "year": 7},
        ],
        "b",
    )
    assert_rows(
        get_current_events_by_type(
            make_df(spark, rows, "raw_details"), ["Tornado"], ["year"]
        ),
        [(2, "Tornado", 7)],
    )


def test_compare_releases_ignores_formatting_differences(spark):
    first = [
        {"event_id": 1, "magnitude": "0.0"},
        {"event_id": 2, "wfo": "X"},
        {"event_id": 3, "damage_crops": "1K"},
    ]
    second = [
        {"event_id": "1.0", "magnitude": "-0", "wfo": " "},
        {"event_id": 2, "cz_name": "X"},
    ]
    releases = [first, second, [first[2]]]
    rows = [
        row
        for day, records in enumerate(releases)
        for row in make_raw_records(records, f"x_c2024010{day}")
    ]
    changes_df = compare_releases(make_df(spark, rows, "raw_details")).drop(
        "previous_file"
    )
    assert_rows(
        changes_df,
        [("x_c20240101", 0, 1, 1, 1, -1000), ("x_c20240102", 1, 2, 0, 0, 1000)],
    )
