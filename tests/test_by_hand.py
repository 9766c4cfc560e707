"""Test ties, nulls and boundary cases in the reports, using small synthetic inputs and hand-computed results."""

import math
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from eventlake.analytics import climate, maps, regions, storms, trends, zones
from eventlake.ingest import history
from eventlake.models import fatalities, releases, versions
from eventlake.quality import landed, points
from eventlake.storage.store import Store
from tests.helpers import (
    assert_rows,
    format_event_time,
    make_raw_records,
    write_archive,
)

AREA_COLUMNS = "state_fips cz_type cz_fips"


def day(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day_of_month, hour)


def records(columns: str, *rows: tuple, file: str = "f") -> list[dict]:
    """Build raw records with the given columns. event_id defaults to the 1-based row number."""

    def format_value(value):
        return format_event_time(value) if isinstance(value, datetime) else value

    row_dicts = (
        {"event_id": event_id} | dict(zip(columns.split(), map(format_value, row)))
        for event_id, row in enumerate(rows, 1)
    )
    return make_raw_records(row_dicts, file)


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()
    return lambda query, **tables: query(
        spark, write_archive(tmp_path / str(next(run_ids)), **tables)
    )


def test_rollup_distinguishes_null_groups_from_subtotals(run):
    columns = "state year event_type episode_id deaths_direct damage_crops"
    rows = [
        ("A", 2000, "Hail", 7, 1, "1K"),
        ("A", None, "Hail", 7, 2, "x"),
        (None, 2000, None, None, 0, "5"),
    ]
    events = records(columns, *rows)
    expected = [
        ("type", "A", 2000, "Hail", 1, 1, 1, 0, 1000),
        ("type", "A", None, "Hail", 1, 1, 2, 0, 0),
        ("type", None, 2000, None, 1, 0, 0, 0, 5),
        ("year", "A", 2000, None, 1, 1, 1, 0, 1000),
        ("year", "A", None, None, 1, 1, 2, 0, 0),
        ("year", None, 2000, None, 1, 0, 0, 0, 5),
        ("state", "A", None, None, 2, 1, 3, 0, 1000),
        ("state", None, None, None, 1, 0, 0, 0, 5),
        ("all", None, None, None, 3, 1, 3, 0, 1005),
    ]
    assert_rows(run(regions.region_rollup, raw_details=events * 2), expected)


def make_near_overflow_tornadoes(file: str = "f") -> list[dict]:
    """Build six segments of one tornado path, each with damage close to the bigint maximum."""
    columns = f"{AREA_COLUMNS} state episode_id event_type damage_property"
    endpoint_columns = (
        "begin_date_time begin_lat begin_lon end_date_time end_lat end_lon"
    )
    row = (1, "C", 1, "A", 1, "Tornado", "9000000000B", *(day(1), 35, -97) * 2)
    return records(f"{columns} {endpoint_columns}", *[row] * 6, file=file)


@pytest.mark.parametrize(
    "query, counted",
    [
        (regions.region_rollup, "events"),
        (regions.state_top_event_types, "events"),
        (maps.county_map_totals, "events"),
        (maps.map_grid_pyramid, "events"),
        (storms.episode_summary, "events"),
        (trends.state_monthly_trend, "events"),
    ],
)
def test_total_is_null_on_bigint_overflow(run, query, counted):
    assert {
        (row[counted], row.damage)
        for row in run(query, raw_details=make_near_overflow_tornadoes()).collect()
    } == {(6, None)}


def test_shares_and_deltas_are_exact_when_total_overflows_bigint(run):
    assert (
        run(zones.county_totals_with_zones, raw_details=make_near_overflow_tornadoes())
        .first()
        .damage
        == 5.4e19
    )
    assert (
        run(regions.state_top_event_types, raw_details=make_near_overflow_tornadoes())
        .first()
        .damage_share
        == 1.0
    )
    events = (
        make_near_overflow_tornadoes("f_c20240110_b1.csv.gz")
        + make_near_overflow_tornadoes("f_c20240210_b1.csv.gz")[1:]
    )
    assert_rows(
        run(releases.release_diff, raw_details=events).select(
            "withdrawn", "damage_change"
        ),
        [(1, -9 * 10**18)],
    )


def test_county_map_bins_equal_damage_together_and_breaks_name_ties_by_sort_order(run):
    decade_end = datetime(1999, 12, 31, 23, 59, 59)
    next_decade = datetime(2000, 1, 1)
    rows = [
        (1, "b", decade_end, "1"),
        (1, "B", decade_end, "1"),
        (1, None, decade_end, "3"),
        (2, None, decade_end, "5"),
        (3, "C", decade_end, "9"),
    ]
    rows += [
        (1, "b", next_decade, "1"),
        (None, "X", decade_end, "1"),
        (4, "X", None, "1"),
    ]
    events = records(
        f"{AREA_COLUMNS} cz_name begin_date_time damage_crops",
        *((1, "C", *row) for row in rows),
    )
    expected = [
        (1, 1990, "B", 3, 5, 1),
        (2, 1990, None, 1, 5, 1),
        (3, 1990, "C", 1, 9, 4),
        (1, 2000, "b", 1, 1, 1),
    ]
    assert_rows(
        run(maps.county_map_totals, raw_details=events).drop(
            "state_fips", "cz_type", "deaths"
        ),
        expected,
    )


def test_grid_cells_floor_positive_and_negative_coordinates(run):
    rows = [
        (-0.1, 4, "hail"),
        (-0.25, 4.2, "Wind"),
        (-0.26, 4, None),
        (0, 0, "Wind"),
        (91, 1, "Wind"),
    ]
    cells_df = run(
        maps.map_grid_pyramid,
        raw_details=records("begin_lat begin_lon event_type", *rows),
    )
    expected = [
        (0, -1, 1, 3, "Wind"),
        (1, -1, 4, 3, "Wind"),
        (2, -1, 16, 2, "Wind"),
        (2, -2, 16, 1, None),
    ]
    assert_rows(cells_df.drop("deaths", "damage"), expected)


def test_costliest_events_break_ties_by_id_and_report_share_of_state_total(run):
    events = records(
        "state damage_property", *[("A", "1")] * 11, ("A", "9"), ("B", "0"), (None, "5")
    )
    top_events_df = run(regions.costliest_events, raw_details=events).select(
        "state", "position", "event_id", "cumulative_share"
    )
    assert_rows(
        top_events_df,
        [("A", 1, 12, 9 / 20), *(("A", n + 1, n, (9 + n) / 20) for n in range(1, 10))],
    )


def test_episode_summary_selects_worst_event_by_deaths_then_damage_then_id(run):
    columns = f"episode_id {AREA_COLUMNS} event_type begin_date_time end_date_time deaths_indirect damage_crops"
    events = records(
        columns,
        (1, 1, "C", 1, "hail", day(2), day(9), 0, "9K"),
        (1, 1, "C", 1, "Wind", day(1), None, 1, "1"),
        (1, 1, "Z", 1, "hail", None, day(3), 1, "2"),
        (1, 1, None, 1, None, None, None, 1, "2"),
        (2,),
        (None,),
    )
    expected = [
        (1, 4, 2, ["Wind", "hail"], day(1), day(9), 3, 0, 9005, 3),
        (2, 1, 0, [], None, None, 0, 0, 0, 5),
    ]
    assert_rows(run(storms.episode_summary, raw_details=events), expected)


def test_rolling_annual_total_starts_in_twelfth_month_of_shared_date_spine(run):
    rows = [
        ("A", datetime(2000, 1, 31)),
        ("A", datetime(2000, 12, 1)),
        ("B", datetime(2001, 1, 1)),
        (None, day(1)),
    ]
    monthly_df = run(
        trends.state_monthly_trend, raw_details=records("state begin_date_time", *rows)
    ).drop("damage")
    assert monthly_df.count() == 2 * 13
    november = date(2000, 11, 1)
    december = date(2000, 12, 1)
    january = date(2001, 1, 1)
    expected = [
        ("A", november, 0, None, None),
        ("A", december, 1, 2, None),
        ("A", january, 0, 1, 1),
    ]
    expected += [
        ("B", november, 0, None, None),
        ("B", december, 0, 0, None),
        ("B", january, 1, 1, 0),
    ]
    assert_rows(monthly_df.filter("month >= '2000-11-01'"), expected)


def test_trend_significance_zero_fills_missing_years_and_corrects_for_ties(run):
    rows = [
        ("A", "Hail", datetime(2000 + year, 1, 1))
        for year in range(5)
        for _ in range(year)
    ]
    rows += [("B", "Hail", datetime(2000, 1, 1)), (None, "Hail", datetime(1980, 1, 1))]
    trends_df = run(
        climate.trend_significance,
        raw_details=records("state event_type begin_date_time", *rows),
    )
    expected_rising = ("A", "Hail", 10, 10, 1.0, 9 / math.sqrt(300 / 18), "rising")
    assert_rows(
        trends_df,
        [expected_rising, ("B", "Hail", 1, -4, 0.0, -3 / math.sqrt(8), "none")],
    )
    single_year_df = run(
        climate.trend_significance,
        raw_details=records("state event_type begin_date_time", rows[0]),
    )
    assert_rows(single_year_df, [("A", "Hail", 1, 0, None, 0.0, "none")])


def test_file_missing_from_one_crawl_is_reported_in_diff_but_keeps_its_version(run):
    listings = [
        ("a", "s", 1, 5, 1),
        ("a", "s", 1, 5, 3),
        ("b", "s", 1, 5, 1),
        ("b", "s", 2, 1, 2),
        ("b", "s", 1, 9, 2),
    ]
    listings += [("b", "s", 2, 0, 2), ("b", "s", 1, 5, 3), ("c", None, 1, 5, 4)]
    discovered_rows = [
        (name, source, "u", day(modified), size, day(crawl))
        for name, source, modified, size, crawl in listings
    ]
    expected_diff = [
        (day(2), "s", 1, 0, 1, 1),
        (day(3), "s", 2, 1, 0, 1),
        (day(4), "s", 0, 0, 2, 0),
    ]
    assert_rows(
        run(history.crawl_diff, discovered_files=discovered_rows * 2), expected_diff
    )
    expected_versions = [
        ("s", "a", 1, day(1), 5, day(1), None, 2),
        ("s", "b", 1, day(1), 5, day(1), day(2), 1),
        ("s", "b", 2, day(2), 1, day(2), day(3), 1),
        ("s", "b", 3, day(1), 5, day(3), None, 1),
    ]
    assert_rows(
        run(history.file_version_history, discovered_files=discovered_rows * 2),
        expected_versions,
    )


def test_detects_file_changes_missed_by_merge(run):
    listings = {"date": (day(2), 0), "size": (day(1), 7), "null": (day(1), 0)}
    listings |= {"both": (day(1, 9), 7), "same": (day(1, 9), 0)}
    tracker_rows = [
        (name, "u", date(2024, 3, 1), "s", None if name == "null" else 0)
        for name in listings
    ]
    discovered_rows = [
        (name, "s", "u", *metadata, day(9)) for name, metadata in listings.items()
    ]
    discovered_rows += [("same", "s", "u", day(2), 0, day(8))]
    missed_df = run(
        history.missed_file_changes,
        file_tracker=tracker_rows * 2,
        discovered_files=discovered_rows,
    )
    expected = [("date", "date_only"), ("size", "size_only"), ("null", "unknown")]
    assert_rows(missed_df.select("file_name", "reason"), expected)


def test_retries_are_ordered_by_time_then_id(run):
    retry_time = day(1) + timedelta(seconds=1.9)
    log = [
        (5, "a", None, day(1), False, 3, "first"),
        (1, "a", None, retry_time, False, None, "second"),
    ]
    log += [
        (2, "a", None, retry_time, True, 9, None),
        (3, "a", None, retry_time, False, 4, None),
    ]
    log += [
        (6, "b", "s", day(1), False, None, "only"),
        (7, "c", "s", day(1), True, 1, None),
    ]
    expected = [
        (None, "a", 4, 3, 2, retry_time, 1, None, 7),
        ("s", "b", 1, 1, 1, None, None, "only", 0),
    ]
    assert_rows(run(history.download_retry_summary, download_log=log * 2), expected)


def test_landing_audit_assigns_first_matching_status(run):
    cases = {
        "x.partial": ([(3, True)], "leftover"),
        "stray": ([], "untracked"),
        "waiting": ([(9, False), (3, None)], "unmarked"),
        "wrong": ([(9, True), (0, True)], "size_differs"),
        "one agrees": ([(9, True), (3, False)], "ok"),
        "unsized": ([(0, True), (None, True)], "ok"),
    }
    tracker_rows = [
        (name, "u", None, "s", size, None, downloaded)
        for name, (rows, _) in cases.items()
        for size, downloaded in rows
    ]
    files = [(name, "s", day(1), b"abc") for name in cases]
    audit_df = run(landed.landing_audit, file_tracker=tracker_rows, landed_files=files)
    assert_rows(
        audit_df,
        [("s", name, 3, len(rows), status) for name, (rows, status) in cases.items()],
    )


def test_event_is_withdrawn_only_by_newer_release_of_same_batch(run):
    ids_by_file = {
        "x_c20240101_b1": (1, 2, 3),
        "x_c20240102_b1": (1,),
        "x_c20240101_b2": (3, 4),
        "undated": (5,),
    }
    events = [
        row
        for file, ids in ids_by_file.items()
        for row in records("event_id", *zip(ids), file=file)
    ]
    withdrawn_df = run(releases.withdrawn_events, raw_details=events).select(
        "event_id", "source_file", "newest_file"
    )
    assert_rows(withdrawn_df, [(2, "x_c20240101_b1", "x_c20240102_b1")])


def test_misplaced_point_is_repaired_if_caused_by_sign_error(run):
    rows = [
        (1, 35.1, -97.1),
        (1, 35.9, -97.9),
        (1, 35.5, 97.5),
        (1, 38.1, -97.5),
        (1, 38.3, -97.5),
    ]
    rows += [(2, 10, 10), (2, 50, 50)]
    events = records(
        f"{AREA_COLUMNS} begin_lat begin_lon", *((1, "C", *row) for row in rows)
    )
    misplaced_df = run(points.misplaced_points, raw_details=events).select(
        "event_id", "cause", "repaired_lat", "repaired_lon"
    )
    assert_rows(
        misplaced_df,
        [(3, "longitude_sign", 35.5, -97.5), (5, "unexplained", None, None)],
    )


def test_truncated_fatality_year_falls_back_to_yearmonth(run):
    cases = [
        (("03/14/62 09:05:00", 196203, None, None), "both"),
        (("03/14/196 09:05:00", 196203, 14, 905), "both"),
        (("03/14/00 09:05:00", 196203, None, None), "both"),
        (("03/14/1962 09:05:00", 200001, 1, 0), "text"),
        (("unreadable", 196203, 14, 905), "fields"),
        (("03/14/00 09:05:00", 6203, 14, 905), None),
    ]
    fatality_records = records(
        "fatality_date fat_yearmonth fat_day fat_time", *(fields for fields, _ in cases)
    )
    actual = (
        run(fatalities.fatality_time_corrected, raw_fatalities=fatality_records)
        .orderBy("line_no")
        .collect()
    )
    assert [row[-2:] for row in actual] == [
        (time_source and datetime(1962, 3, 14, 9, 5), time_source)
        for _, time_source in cases
    ]


def test_event_history_adds_version_only_for_newer_changed_records(spark, tmp_path):
    loads = [
        ("b", 1, "A", "NaN", None),
        ("c", 2, " A", "nan", None),
        ("a", 3, "OLD", 1, None),
    ]
    loads += [("d", 4, "a", "NaN", 930)]
    events = [
        row | {"etl_inserted_at": day(load_day)}
        for file, load_day, *values in loads
        for row in records("state magnitude begin_time", values, file=file)
    ]
    history_df = versions.event_history(
        spark, write_archive(tmp_path, raw_details=events * 2), str(tmp_path / "store")
    )
    expected = [
        (1, day(1), day(4), "b", []),
        (2, day(4), None, "d", ["begin_time", "state"]),
    ]
    assert_rows(
        history_df.select(
            "version", "valid_from", "valid_to", "source_file", "changed_columns"
        ),
        expected,
    )
    stored_df = Store(spark, str(tmp_path / "store")).read(versions.VERSIONS)
    for as_of, expected_states in (
        (datetime(2024, 1, 1), []),
        (day(3, 23), [["A"]]),
        (day(4), [["a"]]),
    ):
        assert_rows(
            versions.get_events_as_of(stored_df, as_of).select("state"), expected_states
        )
