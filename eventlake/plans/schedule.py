"""Scheduled job: merge each crawl in order, download pending files and load them incrementally.

A run commits its merge and each download batch to the manifest, then commits the base tables and its
run log entries atomically. On restart, the job skips logged runs and resumes an interrupted run from
its last commit, producing the same log as an uninterrupted job.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from eventlake.datasets import DATASETS, Dataset
from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.ingest.manifest import FILE_NAME_KEY, TABLE, Manifest
from eventlake.ingest.merge import CRAWLS_PER_STEP, merge_crawl, write_merged_manifest
from eventlake.ingest.pull import pull_in_batches
from eventlake.models.updates import replace_files
from eventlake.operators.totals import literal_rows
from eventlake.sources import landing
from eventlake.sources.archive import read_table
from eventlake.sources.servers import RecordedServer, Server, WebServer
from eventlake.storage.scratch import materialize, work_folder
from eventlake.storage.store import Draft, Snapshot, Store
from eventlake.tasks import run_concurrently

RUN_LOG = "run_log"

# Read up to this many pending crawls in place: materializing by crawl costs a read, a shuffle, a write and a reread.
FEW_CRAWLS = 4

_COUNT_COLUMNS = ("inserted", "updated", "landed", "failed", "loaded_rows", "base_rows")
_LOG_SCHEMA = "crawled_at timestamp_ntz, source_name string, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)


@dataclass(frozen=True)
class Schedule:
    """The scheduled job and its state locations. ``sources`` optionally maps dataset names to source names."""

    manifest: Manifest
    landing_folder: str
    tables: Store
    server: Server = WebServer()
    sources: Mapping[str, str] = field(default_factory=dict)
    waves: int = 2

    def catch_up(self, discovered_df: DataFrame) -> DataFrame:
        """Process each crawl after the last completed one, oldest first, and return the full run log."""
        snapshot = self.tables.snapshot()
        watermark = snapshot.notes.get("crawled_at")
        for crawl_time, crawl_df in _iter_crawls_after(
            discovered_df, datetime.fromisoformat(watermark) if watermark else None
        ):
            snapshot = self._run(snapshot.begin(), crawl_df, crawl_time)
        if "crawled_at" in snapshot.notes:
            return snapshot.read(RUN_LOG)
        return literal_rows(discovered_df.sparkSession, [], _LOG_SCHEMA)

    def _run(self, draft: Draft, crawl_df: DataFrame, crawl_time: datetime) -> Snapshot:
        merged = self._merge_once(crawl_df, crawl_time)
        batches = pull_in_batches(
            self.manifest,
            self.landing_folder,
            self.server,
            crawl_time,
            FILE_NAME_KEY,
            self.waves,
            merged,
        )
        *_, pull_state = batches
        outcomes = self._count(
            pull_state.pending_outcomes,
            landed="outcome = 'landed'",
            failed="outcome = 'failed'",
        )
        actions = merged.notes["run"]["actions"]
        base_row_counts = dict(draft.notes.get("base_rows", {}))

        def load_dataset(dataset: Dataset) -> dict:
            source = self._source(dataset)
            counts = (
                dict.fromkeys(_COUNT_COLUMNS, 0)
                | actions.get(source, {})
                | outcomes.get(source, {})
            )
            if counts["landed"]:
                downloaded_df = landing.filter_data_files(
                    pull_state.attempts.filter("ok"), source
                )
                files_df, _ = landing.repartition_by_size(
                    landing.locate_files(downloaded_df, self.landing_folder)
                )
                _, counts["loaded_rows"] = replace_files(
                    draft, dataset, files_df, crawl_time
                )
                base_row_counts[dataset.name] = draft.read(dataset.base_table).count()
            counts["base_rows"] = base_row_counts.get(dataset.name, 0)
            return {
                "crawled_at": timestamp_ntz_literal(crawl_time),
                "source_name": dataset.name,
            } | counts

        log_rows = run_concurrently(
            crawl_df.sparkSession,
            *(partial(load_dataset, dataset) for dataset in DATASETS.values()),
        )
        draft.append(
            RUN_LOG, literal_rows(crawl_df.sparkSession, log_rows, _LOG_SCHEMA)
        )
        return draft.commit(
            crawled_at=crawl_time.isoformat(), base_rows=base_row_counts
        )

    def _merge_once(self, crawl_df: DataFrame, crawl_time: datetime) -> Snapshot:
        """Merge the crawl unless an interrupted run already did, and return the post-merge manifest snapshot."""
        draft = self.manifest.begin()
        if (last_run := draft.notes.get("run")) and last_run[
            "crawled_at"
        ] == crawl_time.isoformat():
            return self.manifest.store.snapshot(last_run["version"])
        merged_df = write_merged_manifest(
            draft, merge_crawl(draft.read(TABLE), crawl_df)
        )
        # The filter lets the scan skip files that contain only unchanged rows.
        actions = self._count(
            merged_df.filter("inserted OR updates > 0"),
            inserted="inserted",
            updated="updates > 0",
        )
        return draft.commit(
            run={
                "crawled_at": crawl_time.isoformat(),
                "version": draft.version + 1,
                "actions": actions,
            }
        )

    def _count(self, df: DataFrame, **conditions: str) -> dict[str, dict[str, int]]:
        """Count the manifest rows matching each condition, for each source that feeds a dataset."""
        filtered_df = df.filter(
            col("source_name").isin(
                [self._source(dataset) for dataset in DATASETS.values()]
            )
        )
        counts_df = filtered_df.groupBy("source_name").agg(
            *(count_if(expr(condition)) for condition in conditions.values())
        )
        return {
            source: dict(zip(conditions, counts))
            for source, *counts in counts_df.collect()
        }

    def _source(self, dataset: Dataset) -> str:
        return self.sources.get(dataset.name, dataset.name)


def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every archived crawl using the archive's manifest and recorded responses, and return the run log."""
    schedule = Schedule(
        Manifest.from_archive(spark, data_dir),
        work_folder(spark, "landing"),
        Store(spark, work_folder(spark, "base")),
        RecordedServer(read_table(spark, data_dir, "remote_files")),
    )
    return schedule.catch_up(read_table(spark, data_dir, "discovered_files"))


def _iter_crawls_after(
    discovered_df: DataFrame, watermark: datetime | None
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the timestamp and discovered files of each crawl after ``watermark``, oldest first.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet, so selecting one crawl takes a full scan. A
    backlog is therefore materialized once, clustered by crawl, with a string timestamp for data skipping.
    """
    crawled_at = col("crawled_at")
    while True:
        pending_df = discovered_df.filter(
            crawled_at > timestamp_ntz_literal(watermark)
            if watermark
            else crawled_at.isNotNull()
        )
        crawl_times = [
            ts
            for (ts,) in pending_df.select(crawled_at)
            .distinct()
            .orderBy(crawled_at)
            .take(CRAWLS_PER_STEP)
        ]
        if len(crawl_times) <= FEW_CRAWLS:
            for ts in crawl_times:
                yield ts, pending_df.filter(crawled_at == timestamp_ntz_literal(ts))
        else:
            backlog_df = pending_df.filter(
                crawled_at <= timestamp_ntz_literal(crawl_times[-1])
            ).hint("rebalance", "crawled_at")
            backlog_df = materialize(
                backlog_df.withColumn("_crawl", crawled_at.cast("string"))
            )
            for ts in crawl_times:
                yield ts, backlog_df.filter(
                    col("_crawl") == timestamp_ntz_literal(ts).cast("string")
                ).drop("_crawl")
        if len(crawl_times) < CRAWLS_PER_STEP:
            return
        watermark = crawl_times[-1]
