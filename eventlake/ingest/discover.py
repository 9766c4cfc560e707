"""The discovery job: parse directory pages and merge files that match a catalog source into the manifest."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.ingest.manifest import TABLE, Manifest
from eventlake.ingest.merge import CONFLICTS, merge, write_merged_manifest
from eventlake.sources import listing
from eventlake.sources.archive import AS_OF, read_table
from eventlake.sources.catalog import directory_sources
from eventlake.storage.scratch import checkpoint, work_folder
from eventlake.storage.store import Snapshot
from eventlake.tasks import run_concurrently

PER_SOURCE = "discovered_per_source"
PAGE_ERRORS = "page_problems"


@dataclass(frozen=True)
class DiscoveryResult:
    """The tables committed by one discovery run."""

    snapshot: Snapshot

    @property
    def manifest(self) -> DataFrame:
        return self.snapshot.read(TABLE)

    @property
    def per_source(self) -> DataFrame:
        """Number of ``files`` discovered for each directory source."""
        return self.snapshot.read(PER_SOURCE)

    @property
    def failed_pages(self) -> DataFrame:
        """Pages that could not be fetched, with their HTTP ``status`` if there was a response."""
        errors_df = self.snapshot.read(PAGE_ERRORS)
        return errors_df.filter(col("flaw").isNull()).select(
            "fetch_id", "url", "status"
        )

    @property
    def unreadable_rows(self) -> DataFrame:
        """Number of table rows that could not be parsed as file records, per page and ``flaw``."""
        return (
            self.snapshot.read(PAGE_ERRORS)
            .filter(col("flaw").isNotNull())
            .drop("status")
        )

    @property
    def conflicts(self) -> DataFrame:
        """Manifest rows that more than one discovered file record would have updated."""
        return self.snapshot.read(CONFLICTS)


def discover(
    catalog_df: DataFrame,
    pages_df: DataFrame,
    manifest_location: str,
    run_at: datetime | None = None,
) -> DiscoveryResult:
    """Merge one crawl into the stored manifest, which is created if it does not exist."""
    draft = Manifest(pages_df.sparkSession, manifest_location).begin()
    parsed_df = checkpoint(listing.parse_pages(pages_df))
    files_df = listing.extract_file_records(parsed_df, catalog_df)
    crawl_df = files_df.withColumn(
        "crawled_at", timestamp_ntz_literal(run_at or datetime.now())
    )

    counts_df = files_df.groupBy(col("source").alias("source_name")).agg(
        count("*").alias("files")
    )
    run_concurrently(
        pages_df.sparkSession,
        lambda: write_merged_manifest(draft, merge(draft.read(TABLE), crawl_df)),
        lambda: draft.write(PER_SOURCE, _fill_missing_sources(counts_df, catalog_df)),
        lambda: draft.write(PAGE_ERRORS, _find_page_errors(pages_df, parsed_df)),
    )
    return DiscoveryResult(draft.commit())


def discover_files(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Run discovery on the archive's directory pages and return the updated manifest."""
    catalog_df = read_table(spark, data_dir, "source_catalog")
    pages_df = read_table(spark, data_dir, "listing_pages")
    return discover(
        catalog_df, pages_df, Manifest.from_archive(spark, data_dir).location, run_at
    ).manifest


def discover_first_run(
    spark: SparkSession, data_dir: str, run_at: datetime = AS_OF
) -> DataFrame:
    """Summarize discovery from an empty manifest per source, with counts after a rerun to show idempotency."""
    catalog_df = read_table(spark, data_dir, "source_catalog")
    pages_df = read_table(spark, data_dir, "listing_pages")
    location = work_folder(spark, "manifest")
    first_run_df = discover(catalog_df, pages_df, location, run_at).manifest
    rerun_df = discover(catalog_df, pages_df, location, run_at).manifest

    summary_df = first_run_df.groupBy("source_name").agg(
        count("*").alias("files"),
        count_distinct("file_name").alias("names"),
        F.sum("size_bytes").alias("total_bytes"),
        count_if(col("size_bytes") == 0).alias("unsized"),
        F.max("last_modified").alias("newest"),
    )
    rerun_counts_df = rerun_df.groupBy("source_name").agg(
        count("*").alias("files_after_rerun")
    )
    return _fill_missing_sources(
        summary_df.join(rerun_counts_df, "source_name", "full"), catalog_df
    )


def _fill_missing_sources(report_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    sources_df = directory_sources(catalog_df).select(col("name").alias("source_name"))
    return sources_df.join(report_df, "source_name", "left").fillna(0)


def _find_page_errors(pages_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    failed_pages_df = pages_df.filter(
        ~col("status").eqNullSafe(listing.HTTP_OK)
    ).select("fetch_id", "url", "status")
    parse_errors_df = (
        parsed_df.filter(col("flaw").isNotNull())
        .groupBy("fetch_id", col("page_url").alias("url"), "flaw")
        .agg(count("*").alias("table_rows"))
    )
    return failed_pages_df.unionByName(parse_errors_df, allowMissingColumns=True)
