"""Tests for zone-to-county matching, using synthetic names."""

from eventlake.analytics.zones import (
    county_zone_matching,
    match_zones,
    aggregate_by_county,
)
from tests.helpers import assert_rows, make_df

SCHEMA = (
    "state_fips int, cz_type string, cz_fips int, cz_name string, episode_id bigint"
)


def test_zones_match_by_name_then_by_shared_episodes(spark):
    counties = {1: "ELM", 2: "St. Ash", 3: "ASH", 4: "OAK County", 5: "FIR"}
    zones = {
        11: "\telm zone",
        12: "ST ASH",
        13: "ELM AND NORTHERN OAK",
        14: "HIGH RIDGES",
        15: "FAR SHORE",
        16: None,
    }
    rows = [(1, "C", fips, name, None) for fips, name in counties.items()] * 2
    rows += [(1, "Z", fips, name, None) for fips, name in zones.items()]
    rows += [(1, "C", 99, "ELM", None), (2, "z", 11, "ELM", None)]
    rows += [(1, "M", 17, "ELM", None), (None, "Z", 18, "ELM", None)]
    rows += [
        (1, cz_type, fips, None, episode_id)
        for episode_id in (1, 2, 3)
        for cz_type, fips in (("Z", 14), ("C", 5))
    ]
    rows += [(1, "Z", 14, None, 4), (1, "Z", 15, None, 4), (1, "C", 1, None, 4)]

    events_df = make_df(spark, rows, SCHEMA)
    assert_rows(
        match_zones(events_df).select(
            "state_fips", "zone_fips", "county_fips", "method", "confidence", "weight"
        ),
        [
            (1, 11, 1, "name", 1.0, 1.0),
            (1, 12, 2, "name", 1.0, 1.0),
            (1, 13, 1, "name", 0.5, 0.5),
            (1, 13, 4, "name", 0.5, 0.5),
            (1, 14, 5, "episodes", 0.75, 1.0),
            (1, 15, None, "unmatched", None, None),
            (1, 16, None, "unmatched", None, None),
            (2, 11, None, "unmatched", None, None),
        ],
    )


def test_zone_to_county_allocation_preserves_totals(spark):
    areas = [
        ("C", 1, "ELM", 10),
        ("C", 2, "OAK", 0),
        ("Z", 1, "ELM AND OAK", 100),
        ("Z", 2, "RIDGES", 7),
    ]
    rows = [
        (1, cz_type, fips, name, None, 1, damage)
        for cz_type, fips, name, damage in areas
    ]
    totals_df = aggregate_by_county(
        make_df(spark, rows, f"{SCHEMA}, deaths bigint, damage bigint")
    )
    expected_county_totals = [(1, 1, 1.5, 1.5, 60.0, 0.5), (1, 2, 1.5, 1.5, 50.0, 0.5)]
    assert_rows(totals_df, [*expected_county_totals, (1, None, 1.0, 1.0, 7.0, 1.0)])


def test_most_zone_events_match_a_county_in_large_archive(spark, data_root):
    matches_pdf = county_zone_matching(spark, str(data_root / "sf0.1")).toPandas()
    total_zone_events = matches_pdf.drop_duplicates(
        ["state_fips", "zone_fips"]
    ).zone_events.sum()
    assert (
        matches_pdf.weight * matches_pdf.zone_events
    ).sum() > 0.9 * total_zone_events
