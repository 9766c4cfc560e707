"""Tests for the scheduled job, using synthetic crawls."""

import re
from datetime import date, datetime, timedelta

import pytest

from eventlake.ingest.manifest import FILE_NAME_KEY, TABLE, Manifest
from eventlake.ingest.merge import merge, merge_crawl, get_latest_crawl
from eventlake.ingest.pull import pull_in_batches
from eventlake.operators.lookup import BROADCAST_ROWS
from eventlake.plans.schedule import FEW_CRAWLS, Schedule, scheduled_runs
from eventlake.sources.archive import read_table
from eventlake.sources.landing import locate_files
from eventlake.sources.servers import RecordedServer
from eventlake.storage.store import Draft, Store
from tests.helpers import assert_rows, make_df, gzip_text, write_archive

FIRST = datetime(2024, 3, 9, 2, 30)
SECOND = datetime(2024, 3, 10, 2, 30)

# Run 1 downloads both manifest entries for "a" and a non-data file, and fails on "gone". Run 2 detects that "a"
# changed and replaces its rows, fails on "gone" again, and downloads a truncated file that yields no rows.
RUN_LOG_ROWS = [
    (FIRST, "details", 2, 0, 3, 1, 2, 2),
    (FIRST, "fatalities", 1, 0, 1, 0, 1, 1),
    (FIRST, "locations", 0, 0, 0, 0, 0, 0),
    (SECOND, "details", 2, 2, 4, 1, 3, 3),
    (SECOND, "fatalities", 0, 0, 0, 0, 0, 1),
    (SECOND, "locations", 0, 0, 0, 0, 0, 0),
]


def create_test_archive(folder, events_source: str) -> str:
    one_row_csv = gzip_text("EVENT_ID\n3\n")
    two_row_csv = gzip_text("EVENT_ID\n1\n1\nlong,line\n")
    contents = {
        "a.csv.gz": two_row_csv,
        "b.csv.gz": one_row_csv,
        "notes.txt": one_row_csv,
        "deaths.csv.gz": one_row_csv,
        "cut.csv.gz": one_row_csv[:-3],
    }
    discovered = [
        (events_source, name, 9, FIRST)
        for name in ("a.csv.gz", "notes.txt", "gone.csv.gz")
    ]
    discovered += [
        (events_source, name, 10, SECOND)
        for name in ("a.csv.gz", "b.csv.gz", "cut.csv.gz")
    ]
    discovered += [
        ("fatalities", "deaths.csv.gz", 9, crawl) for crawl in (FIRST, SECOND)
    ]
    return write_archive(
        folder,
        file_tracker=[
            (
                "a.csv.gz",
                "a.csv.gz",
                date(2024, 1, 1),
                events_source,
                9,
                None,
                False,
                None,
            )
        ]
        * 2,
        discovered_files=[
            (name, source, name, FIRST, size, crawl)
            for source, name, size, crawl in reversed(discovered)
        ],
        remote_files=contents.items(),
    )


@pytest.fixture
def scans(spark, settings):
    """Return a function that counts the test's Parquet scans so far whose paths contain a given substring."""
    settings(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.ui.explainMode": "simple",
        }
    )
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    def count_scans(substring: str) -> int:
        executions = map(
            status_store.execution,
            range(first_execution_id, get_latest_execution_id() + 1),
        )
        plans = [
            e.get().physicalPlanDescription().split("== Initial Plan ==")[0]
            for e in executions
            if e.isDefined()
        ]
        return sum(
            substring in paths
            for plan in plans
            for paths in re.findall(r"FileIndex\(.*?\)\[(.*?)]", plan)
        )

    first_execution_id = get_latest_execution_id() + 1
    return count_scans


def test_schedules_one_run_per_crawl(spark, tmp_path):
    assert_rows(
        scheduled_runs(spark, create_test_archive(tmp_path, "details")), RUN_LOG_ROWS
    )


def test_backfill_avoids_redundant_crawl_and_manifest_scans(spark, tmp_path, scans):
    crawls = [SECOND + timedelta(microseconds=i) for i in range(FEW_CRAWLS + 1)]
    discovered = [
        (f"{i}.csv.gz", "details", "url", FIRST, 9, crawl)
        for i, crawl in enumerate(crawls)
    ]
    archive = write_archive(
        tmp_path,
        discovered_files=discovered[::-1],
        remote_files=[("url", gzip_text("EVENT_ID\n3\n"))],
    )
    run_log_df = scheduled_runs(spark, archive).filter("source_name = 'details'")
    assert_rows(
        run_log_df,
        [(crawl, "details", 1, 0, 1, 0, 1, i) for i, crawl in enumerate(crawls, 1)],
    )
    assert scans("/discovered_files") == 2
    assert scans("/data/file_tracker/") <= 8 * len(crawls)


@pytest.mark.parametrize("crawls_per_step", [1, 2])
def test_backfill_counts_nulls_and_duplicates_regardless_of_batch_size(
    spark, tmp_path, monkeypatch, crawls_per_step
):
    monkeypatch.setattr("eventlake.plans.schedule.CRAWLS_PER_STEP", crawls_per_step)
    monkeypatch.setattr("eventlake.plans.schedule.FEW_CRAWLS", 1)
    discovered = [("a.csv.gz", "details", "a", FIRST)] * 2 + [
        ("a.csv.gz", None, "a", FIRST)
    ]
    discovered += [
        (None, "details", url, crawl)
        for url in ("a", "none")
        for crawl in (FIRST, SECOND)
    ]
    discovered += [
        ("never.csv.gz", "details", "a", None),
        ("no url.csv.gz", "details", None, SECOND),
    ]
    discovered += [("no records.csv.gz", "details", "none", SECOND)]
    archive = write_archive(
        tmp_path,
        file_tracker=[
            {},
            {"source_name": "details", "file_name": "unflagged.csv.gz", "url": "a"},
        ],
        discovered_files=[
            (name, source, url, FIRST, 9, crawl)
            for name, source, url, crawl in discovered
        ],
        remote_files=[
            ("a", gzip_text("EVENT_ID\n1\n1\n")),
            ("none", gzip_text("EVENT_ID\n")),
        ],
    )
    run_log_df = scheduled_runs(spark, archive).filter("source_name = 'details'")
    assert_rows(
        run_log_df,
        [(FIRST, "details", 4, 0, 2, 2, 2, 2), (SECOND, "details", 4, 0, 1, 5, 0, 2)],
    )


def test_restarting_after_every_commit_produces_same_run_log(
    spark, tmp_path, monkeypatch
):
    archive = create_test_archive(tmp_path, "own name")
    manifest = Manifest.from_archive(spark, archive)
    store = Store(spark, str(tmp_path / "tables"))
    server = RecordedServer(read_table(spark, archive, "remote_files"))
    schedule = Schedule(
        manifest,
        str(tmp_path / "landing"),
        store,
        server,
        sources={"details": "own name"},
    )
    crawls_df = read_table(spark, archive, "discovered_files")
    original_commit = Draft.commit

    def commit_and_crash(draft, **metadata):
        original_commit(draft, **metadata)
        raise RuntimeError("made-up stop")

    # Each run commits four times: the manifest merge, two download batches and the output tables.
    monkeypatch.setattr(Draft, "commit", commit_and_crash)
    for _ in range(8):
        with pytest.raises(RuntimeError, match="made-up stop"):
            schedule.catch_up(crawls_df)
    assert_rows(schedule.catch_up(crawls_df), RUN_LOG_ROWS)
    details_df = store.read("base_details").select("source_file", "etl_inserted_at")
    assert_rows(
        details_df, [("a.csv.gz", SECOND), ("a.csv.gz", SECOND), ("b.csv.gz", SECOND)]
    )


@pytest.mark.parametrize("few", [BROADCAST_ROWS, 0])
def test_incremental_crawl_merge_matches_full_merge(spark, awkward, monkeypatch, few):
    monkeypatch.setattr("eventlake.ingest.merge.BROADCAST_ROWS", few)
    manifest_df = read_table(spark, awkward, TABLE)
    crawl_df = get_latest_crawl(read_table(spark, awkward, "discovered_files"))
    assert_rows(merge_crawl(manifest_df, crawl_df), merge(manifest_df, crawl_df))


def test_download_batch_updates_manifest_with_broadcast_join(
    spark, tmp_path, monkeypatch, capsys
):
    archive = create_test_archive(tmp_path, "details")
    original_write = Draft.write
    manifest = Manifest.from_archive(spark, archive)
    server = RecordedServer(read_table(spark, archive, "remote_files"))

    def explain_and_write(draft, name, df):
        if name == TABLE:
            df.explain()
        return original_write(draft, name, df)

    monkeypatch.setattr(Draft, "write", explain_and_write)
    (batch_result,) = pull_in_batches(
        manifest, str(tmp_path / "landing"), server, FIRST, FILE_NAME_KEY, waves=1
    )
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert_rows(
        manifest.read().select("downloaded", "date_downloaded"), [(True, FIRST)] * 2
    )
    assert_rows(
        batch_result.pending_outcomes.select("file_name", "outcome"),
        [("a.csv.gz", "landed")] * 2,
    )


def test_locate_files_uses_one_partition_per_core(spark, tmp_path, settings):
    num_cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(5 * num_cores)})
    files_df = make_df(
        spark, [("details", "a.csv.gz")], "source_name string, file_name string"
    )
    assert locate_files(files_df, str(tmp_path)).rdd.getNumPartitions() == num_cores
