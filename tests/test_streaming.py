"""Tests for streaming jobs, restarting the query between input batches."""

import os
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from eventlake.datasets import DETAILS
from eventlake.models.base import load_base
from eventlake.sources.archive import SCHEMAS
from eventlake.storage.store import MAX_PARTS, Draft, Store
from eventlake.streaming import fatality_join, loading, monitors, totals
from eventlake.streaming.event_state import SORT_BY_EVENT_ID, filter_to_batch_events
from eventlake.streaming.runner import STATE_SETTINGS, read_parquet_stream
from tests.helpers import (
    LOADED_AT,
    make_arrow_table,
    assert_rows,
    make_df,
    make_raw_records,
    gzip_text,
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 3, day_of_month, 2, 30)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to each table's input directory, run the job to completion, and return a snapshot of its tables."""
    file_ids = count()

    def write_and_run(start_job, **rows_by_table):
        for name, rows in rows_by_table.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    make_arrow_table(rows, name),
                    tmp_path / name / f"{next(file_ids)}.parquet",
                )
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), name)
            for name in rows_by_table
        ]
        start_job(*streams, str(tmp_path / "job")).awaitTermination()
        return Store(spark, str(tmp_path / "job")).snapshot()

    return write_and_run


def test_each_landed_file_is_loaded_once(spark, tmp_path):
    def write_and_load(**contents: bytes):
        (tmp_path / "landing" / "details").mkdir(parents=True, exist_ok=True)
        for name, content in contents.items():
            path = tmp_path / "landing" / "details" / name
            path.write_bytes(content)
            if "old" in name:
                os.utime(path, (1e9, 1e9))
        file_stream = loading.watch_landing(
            spark, str(tmp_path / "landing"), "details", str(tmp_path / "job")
        )
        loading.start_loading(file_stream, str(tmp_path / "job")).awaitTermination()
        return loading.totals_per_file(
            loading.read_loaded(spark, str(tmp_path / "job"))
        )

    assert_rows(write_and_load(), [])
    first_csv = gzip_text("EVENT_ID,DAMAGE_CROPS\n1,2K\n1.0,3K\nshort\n")
    assert_rows(
        write_and_load(**{"a.csv.gz": first_csv, "b.csv.gz.partial": first_csv}),
        [("a.csv.gz", 2, 1, 5000)],
    )
    # The truncated file is synthetic test data.
    later_files = {
        "old é 1%.csv.gz": gzip_text("damage_property,event_id\n7,2\n"),
        "cut.csv.gz": first_csv[:-4],
    }
    expected = [("a.csv.gz", 2, 1, 5000), ("old é 1%.csv.gz", 1, 1, 7)]
    assert_rows(write_and_load(**later_files), expected)
    assert_rows(write_and_load(), expected)


def test_streaming_load_matches_batch_for_hidden_files_and_unknown_columns(
    spark, tmp_path
):
    folder = str(tmp_path / "landing")
    location = str(tmp_path / "job")
    os.makedirs(f"{folder}/details")
    for name in ("a.csv.gz", "_b.csv.gz", ".c.csv.gz"):
        (tmp_path / "landing" / "details" / name).write_bytes(
            gzip_text(f"EVENT_ID,NEW\n1,{name}\n")
        )
    loading.start_loading(
        loading.watch_landing(spark, folder, "details", location), location
    ).awaitTermination()
    streamed_df = loading.read_loaded(spark, location).drop("etl_inserted_at")
    assert_rows(
        streamed_df.select("other_columns.new"),
        [["a.csv.gz"], ["_b.csv.gz"], [".c.csv.gz"]],
    )
    assert_rows(
        streamed_df,
        load_base(Store(spark, str(tmp_path / "base")), DETAILS, folder).drop(
            "etl_inserted_at"
        ),
    )


def test_micro_batches_compact_state_without_rewriting_base_files(
    spark, tmp_path, deliver, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    history = make_raw_records(
        ({"event_id": i, "state": "OLD"} for i in range(30_000)), "a"
    )
    base_files = (
        deliver(totals.start_region_totals, raw_details=history)
        .read(totals.EVENT_CONTRIBUTIONS)
        .inputFiles()
    )
    for i in range(30):
        correction = make_arrow_table(
            make_raw_records([{"event_id": i, "state": "NEW"}], f"b{i}"), "raw_details"
        )
        pq.write_table(correction, tmp_path / "raw_details" / f"small{i}.parquet")
    stream_reader = spark.readStream.schema(SCHEMAS["raw_details"]).option(
        "maxFilesPerTrigger", 1
    )
    totals.start_region_totals(
        stream_reader.parquet(f"{tmp_path}/raw_details"), f"{tmp_path}/job"
    ).awaitTermination()

    snapshot = Store(spark, f"{tmp_path}/job").snapshot()
    assert (
        snapshot.version == 31
        and len(snapshot.tables[totals.EVENT_CONTRIBUTIONS]["parts"]) <= MAX_PARTS
    )
    assert set(base_files) <= set(
        snapshot.read(totals.EVENT_CONTRIBUTIONS).inputFiles()
    )
    assert_rows(
        snapshot.read(totals.REGION_TOTALS).select("state", "events"),
        [("OLD", 29_970), ("NEW", 30)],
    )


def test_batch_id_ranges_are_pushed_down_to_state_scan(
    spark, tmp_path, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "10000"})
    state_df = Store(spark, str(tmp_path)).replace(
        "state", spark.range(-(10**9), 10**9, 10**5).toDF("event_id"), SORT_BY_EVENT_ID
    )
    filtered_df = filter_to_batch_events(
        state_df, make_df(spark, [[0], [7], [500_000]], "event_id bigint")
    )
    filtered_df.explain()
    assert (
        "And(GreaterThanOrEqual(event_id,0),LessThanOrEqual(event_id,7))"
        in capsys.readouterr().out
    )
    assert_rows(filtered_df, [[0], [500_000]])
    assert (
        filter_to_batch_events(state_df, state_df.filter("event_id % 3 = 0")).count()
        == 6667
    )


def test_staging_deduplicates_and_routes_records_to_clean_or_quarantine(deliver):
    valid_row = {
        "event_id": " 1",
        "begin_date_time": "01-JAN-99 00:00:00",
        "event_type": "Hail",
    }
    records = make_raw_records(
        [
            valid_row,
            valid_row | {"event_id": "n/a", "event_type": " "},
            valid_row | {"event_id": 3},
        ]
    )
    deliver(loading.start_staging, raw_details=records[:2] * 2)
    snapshot = deliver(loading.start_staging, raw_details=records)
    assert_rows(
        snapshot.read(loading.CLEAN).select("event_id", "line_no"), [(1, 1), (3, 3)]
    )
    assert_rows(
        snapshot.read(loading.QUARANTINE).select("event_id", "verdict"),
        [("n/a", "event_id,event_type")],
    )
    month = date(2024, 1, 1)
    assert_rows(
        loading.count_outcomes_per_month(snapshot),
        [(month, "clean", 2, 1), (month, "event_id,event_type", 1, 1)],
    )


def test_late_observation_is_counted_without_overwriting_latest_values(spark, deliver):
    latest = ("a", "s", "new", day(1), 2, day(12))
    deliver(
        monitors.start_latest_sightings,
        discovered_files=[latest, ("a", None, "u", day(1), 1, day(13))],
    )
    snapshot = deliver(
        monitors.start_latest_sightings,
        discovered_files=[latest, ("a", "s", "old", day(2), 3, day(10))],
    )
    assert_rows(
        snapshot.read(monitors.LATEST_OBSERVATIONS),
        [("s", "a", "new", day(1), 2, day(10), day(12), 2)],
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_download_attempts_are_deduplicated_and_aggregated_by_attempt_date(deliver):
    first_batch = [
        (1, "a", None, day(10), False, 5, "reset"),
        (2, "a", "s", day(20), True, 7, None),
    ]
    deliver(monitors.start_download_health, download_log=first_batch)
    snapshot = deliver(
        monitors.start_download_health,
        download_log=[*first_batch, (3, "a", None, day(10), True, None, None)],
    )
    expected = [
        (None, day(10).date(), 2, 1, 0.5, 0),
        ("s", day(20).date(), 1, 0, 0.0, 7),
    ]
    assert_rows(snapshot.read(monitors.DOWNLOAD_HEALTH), expected)


def test_running_query_processes_new_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "job")
    input_dir.mkdir()
    query = monitors.start_download_health(
        read_parquet_stream(spark, str(input_dir), "download_log"),
        location,
        every="1 second",
    )
    try:
        for attempt_id in (1, 2):
            attempt = make_arrow_table(
                [(attempt_id, "a", "s", day(1), True, 7, None)], "download_log"
            )
            pq.write_table(attempt, tmp_path / "unfinished")
            (tmp_path / "unfinished").rename(input_dir / f"{attempt_id}.parquet")
            query.processAllAvailable()
            assert (
                Store(spark, location).read(monitors.DOWNLOAD_HEALTH).first().attempts
                == attempt_id
            )
    finally:
        query.stop()


def test_region_totals_apply_corrections_and_ignore_stale_releases(deliver):
    def make_release(file_name: str, *events: tuple) -> list[dict]:
        return make_raw_records(
            (
                dict(zip(("event_id", "state", "deaths_direct"), event))
                for event in events
            ),
            file_name,
        )

    deliver(
        totals.start_region_totals,
        raw_details=make_release("b", (1, "GONE", 5), (2, None, 1), (None, "NO ID", 1)),
    )
    snapshot = deliver(
        totals.start_region_totals,
        raw_details=make_release("c", (1, "NEW", 2)) + make_release("a", (2, "OLD", 9)),
    )
    assert_rows(
        totals.read_region_totals(snapshot),
        [("NEW", None, 1, 2, 0, 0), (None, None, 1, 1, 0, 0)],
    )


def test_damage_overflow_yields_null_until_corrected(spark, deliver):
    def make_release(file_name: str, damage: str) -> list[dict]:
        return make_raw_records(
            ({"event_id": event_id, "damage_property": damage} for event_id in (1, 2)),
            file_name,
        )

    overflow_records = make_release("a", "9000000000B")
    assert_rows(
        loading.totals_per_file(make_df(spark, overflow_records, "raw_details")),
        [("a", 2, 2, None)],
    )
    for records, expected_damage in [
        (overflow_records, None),
        (make_release("b", "1K"), 2000),
    ]:
        snapshot = deliver(totals.start_region_totals, raw_details=records)
        assert_rows(
            totals.read_region_totals(snapshot).select("events", "damage"),
            [(2, expected_damage)],
        )


def test_fatalities_join_events_regardless_of_arrival_order(deliver):
    week = timedelta(days=7)
    fatalities = make_raw_records(
        ({"fatality_id": i, "event_id": i or None} for i in range(4)), "deaths"
    )
    load_times = {
        1: LOADED_AT - week,
        2: LOADED_AT + week,
        3: LOADED_AT + week + timedelta(microseconds=1),
        None: LOADED_AT,
    }
    events = make_raw_records(
        ({"event_id": key, "etl_inserted_at": ts} for key, ts in load_times.items()),
        "events",
    )

    def run_join(**rows_by_table):
        snapshot = deliver(fatality_join.start_fatality_join, **rows_by_table)
        assert snapshot.read(fatality_join.RECORDS).filter("event_id IS NULL").isEmpty()
        return fatality_join.read_joined_rows(snapshot).select(
            "fatality_id", "details_line"
        )

    assert_rows(
        run_join(raw_fatalities=fatalities[:2], raw_details=events[1:]),
        [(0, None), (1, None)],
    )
    assert_rows(
        run_join(raw_fatalities=fatalities, raw_details=events),
        [(0, None), (1, 1), (2, 2), (3, None)],
    )


def test_batch_replay_after_crash_is_idempotent(deliver, monkeypatch):
    records = make_raw_records([{"event_id": "a"}, {"event_id": "b"}])
    original_commit = Draft.commit

    def commit_and_crash(draft, **metadata):
        original_commit(draft, **metadata)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Draft, "commit", commit_and_crash)
        deliver(loading.start_staging, raw_details=records[:1])
    snapshot = deliver(loading.start_staging, raw_details=records)
    assert_rows(snapshot.read(loading.QUARANTINE).select("event_id"), [["a"], ["b"]])
