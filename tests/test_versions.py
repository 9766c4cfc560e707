"""Tests for event versioning: query plan cost and consistent results for skewed event IDs."""

import re
from datetime import datetime

import pytest

from eventlake.datasets import DETAILS
from eventlake.models import versions
from eventlake.models.events import ALL_COLUMNS, build_event_records
from eventlake.plain_sql import build_query
from eventlake.sources.archive import read_raw
from tests.helpers import (
    assert_equals_sql,
    assert_rows,
    make_raw_records,
    write_archive,
)

MAY, JUNE, JULY = (datetime(2024, month, 1) for month in (5, 6, 7))


def test_records_are_shuffled_and_sorted_once(spark, sample, capsys):
    versions.event_versions(read_raw(spark, sample, DETAILS)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Sort [")) == (
        1,
        1,
        1,
    )


def test_versions_preserve_all_record_columns(spark, awkward):
    base_df = read_raw(spark, awkward, DETAILS)
    versions_df = versions.event_versions(base_df).withColumnRenamed(
        "valid_from", "etl_inserted_at"
    )
    assert versions_df.columns == [
        *ALL_COLUMNS,
        "changed_columns",
        "version",
        "valid_to",
    ]
    assert (
        versions_df.select(*ALL_COLUMNS).subtract(build_event_records(base_df)).count()
        == 0
    )


def test_skewed_event_is_preaggregated_before_shuffle(spark, tmp_path, capsys):
    records = make_raw_records(
        {"event_id": 7, "state": i} for i in range(versions.CROWDED_RECORDS + 1)
    )
    versions_df = versions.event_versions(
        read_raw(spark, write_archive(tmp_path, raw_details=records), DETAILS)
    )
    versions_df.explain()
    assert re.search(
        r"(?s)hashpartitioning\(event_id#\d+L, \d+\).*partial_max_by",
        capsys.readouterr().out,
    )
    assert_rows(
        versions_df.select("event_id", "version", "state"),
        [(7, 1, str(versions.CROWDED_RECORDS))],
    )


@pytest.mark.parametrize("crowded_events", [0, 1, 2])
def test_skew_handling_preserves_versions_with_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, crowded_events
):
    def make_release(file_name: str, loaded_at: datetime, *events: tuple) -> list[dict]:
        return make_raw_records(
            (
                {"event_id": key, "state": state, "etl_inserted_at": loaded_at}
                for key, state in events
            ),
            file_name,
        )

    monkeypatch.setattr(versions, "CROWDED_RECORDS", 1)
    monkeypatch.setattr(versions, "CROWDED_EVENTS", crowded_events)
    records = make_release(
        "b",
        MAY,
        (1, "OUTDONE"),
        (" 1.0", "A"),
        (2, None),
        (None, "NO ID"),
        ("n/a", "NO ID"),
    )
    records += make_release("a", JUNE, (1, "LATE")) + make_release(
        "c", JULY, (1, None), (2, " "), (None, "NO ID")
    )
    history_df = versions.event_history(
        spark, write_archive(tmp_path, raw_details=records * 2)
    )
    expected = [
        (1, 1, MAY, JULY, "A", []),
        (1, 2, JULY, None, None, ["state"]),
        (2, 1, MAY, None, None, []),
    ]
    assert_rows(
        history_df.select(
            "event_id", "version", "valid_from", "valid_to", "state", "changed_columns"
        ),
        expected,
    )


def test_event_history_matches_sql_with_skewed_events(spark, awkward, monkeypatch):
    monkeypatch.setattr(versions, "CROWDED_RECORDS", 1)
    monkeypatch.setattr(versions, "CROWDED_EVENTS", 20)
    assert_equals_sql(
        versions.event_history(spark, awkward), awkward, build_query("event_history")
    )
