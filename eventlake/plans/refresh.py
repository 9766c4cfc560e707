"""End-to-end refresh from directory listings to staged tables: discover, download, load and stage.

The stages share only the persisted manifest and the landing folder. Each can run independently, and
an interrupted refresh resumes when it is rerun.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from eventlake.ingest.discover import DiscoveryResult, discover
from eventlake.ingest.manifest import Manifest
from eventlake.ingest.pull import PullState, pull
from eventlake.models.staging import staged_column
from eventlake.operators.totals import literal_rows
from eventlake.plans.build import Build, build, unpack_archive
from eventlake.sources.archive import AS_OF, read_table
from eventlake.sources.servers import RecordedServer, Server, WebServer, fetch_pages
from eventlake.storage.scratch import work_folder


@dataclass(frozen=True)
class RefreshResult:
    discovery: DiscoveryResult
    pull: PullState
    build: Build

    @property
    def summary(self) -> DataFrame:
        """File and record counts for each stage, per dataset."""
        outcomes_df = self.pull.outcomes
        file_counts_df = outcomes_df.groupBy("source_name").agg(
            count("*").alias("tracked"),
            count("outcome").alias("pending"),
            count("landed_bytes").alias("landed"),
            count_if(~col("downloaded")).alias("still_pending"),
        )
        load_stats_df = literal_rows(
            outcomes_df.sparkSession,
            (
                {
                    "source_name": dataset.name,
                    "data_files": stats.files,
                    "base_rows": stats.records,
                }
                for dataset, stats in self.build.loads.items()
            ),
            "source_name string, data_files bigint, base_rows bigint",
        )
        return (
            load_stats_df.join(file_counts_df, "source_name", "left")
            .join(self._event_ids(), "source_name", "left")
            .select(*file_counts_df.columns, "data_files", "base_rows", "event_ids")
            .fillna(0)
        )

    def _event_ids(self) -> DataFrame:
        snapshot = self.build.snapshot
        count_dfs = [
            snapshot.read(dataset.base_table).agg(
                lit(dataset.name).alias("source_name"),
                count_distinct(staged_column(dataset, "event_id")).alias("event_ids"),
            )
            for dataset, stats in self.build.loads.items()
            if stats.records
        ]
        empty_df = literal_rows(
            snapshot.store.spark, [], "source_name string, event_ids bigint"
        )
        return reduce(DataFrame.unionByName, count_dfs, empty_df)


def refresh(
    catalog_df: DataFrame,
    manifest_location: str,
    landing_folder: str,
    warehouse_location: str,
    pages: DataFrame | None = None,
    server: Server | None = None,
    with_tests: bool = True,
    with_marts: bool = False,
    run_at: datetime | None = None,
    patterns: Mapping[str, str] | None = None,
    waves: int = 1,
) -> RefreshResult:
    """Run all stages, fetching the directory listings from the server unless ``pages`` is provided.

    ``patterns`` is passed to ``build`` to locate the files of datasets whose source has a different name.
    ``waves`` is passed to ``pull`` as the number of download batches, each committed to the manifest.
    """
    spark = catalog_df.sparkSession
    server = server or WebServer()
    run_at = run_at or datetime.now()
    pages = fetch_pages(catalog_df, server, run_at) if pages is None else pages
    return RefreshResult(
        discover(catalog_df, pages, manifest_location, run_at),
        pull(spark, manifest_location, landing_folder, server, run_at, waves=waves),
        build(
            spark,
            landing_folder,
            warehouse_location,
            with_tests,
            with_marts,
            patterns,
            run_at,
        ),
    )


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh from the archive's listing pages, manifest and landed files, and return per-stage counts."""
    return refresh(
        read_table(spark, data_dir, "source_catalog"),
        Manifest.from_archive(spark, data_dir).location,
        unpack_archive(spark, data_dir),
        work_folder(spark, "warehouse"),
        pages=read_table(spark, data_dir, "listing_pages"),
        server=RecordedServer(read_table(spark, data_dir, "remote_files")),
        with_tests=False,
        run_at=AS_OF,
    ).summary
