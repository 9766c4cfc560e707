"""Change history of published files, derived from crawls, the download log and file names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    get,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from eventlake.functions.file_names import series_of
from eventlake.functions.timestamps import seconds_between
from eventlake.ingest.manifest import FILE_KEY, TABLE
from eventlake.ingest.merge import get_latest_crawl
from eventlake.operators.lookup import lookup
from eventlake.operators.totals import sum_or_zero
from eventlake.sources.archive import read_table


def build_file_versions(discovered: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a new version whenever a file's modified time or size changes."""
    file_window = Window.partitionBy("source", "file_name").orderBy("crawled_at")
    is_new_version = ~col("listed").eqNullSafe(col("listed_before"))
    versions = (
        _with_previous_observation(discovered)
        .withColumn("version", count_if(is_new_version).over(file_window).cast("int"))
        .groupBy(
            "source", "file_name", "version", "listed.modified", "listed.size_bytes"
        )
        .agg(F.min("crawled_at").alias("crawled_at"), count("*").alias("crawls"))
    )
    return versions.select(
        "source",
        "file_name",
        "version",
        "modified",
        "size_bytes",
        col("crawled_at").alias("valid_from"),
        lead("crawled_at").over(file_window).alias("valid_to"),
        "crawls",
    )


def diff_crawls(discovered: DataFrame) -> DataFrame:
    """Count the files added, removed or changed since the previous crawl, per crawl and source."""
    crawl_times = discovered.agg(sort_array(collect_set("crawled_at")).alias("times"))
    crawls = crawl_times.select(
        "times", posexplode("times").alias("at", "crawled_at")
    ).select(
        "crawled_at",
        get("times", col("at") - 1).alias("previous_crawl"),
        get("times", col("at") + 1).alias("next_crawl"),
    )
    in_previous_crawl = col("seen_before") == col("previous_crawl")
    counts = (
        _with_previous_observation(discovered)
        .groupBy("source", "crawled_at", "seen_before")
        .agg(
            count("*").alias("files"),
            count_if(col("listed") != col("listed_before")).alias("changed"),
        )
        .join(crawls, "crawled_at")
    )
    # Each file is counted once for its own crawl and once as the baseline for the next crawl.
    is_current = col("reported_at") == col("crawled_at")
    total, retained = (
        sum_or_zero(when(cond, col("files")))
        for cond in (is_current, is_current & in_previous_crawl)
    )
    reported_at = array(
        when(col("previous_crawl").isNotNull(), col("crawled_at")), "next_crawl"
    )
    return (
        counts.withColumn("reported_at", explode(array_compact(reported_at)))
        .groupBy("reported_at", "source")
        .agg(
            total.alias("files"),
            (total - retained).alias("appeared"),
            (sum_or_zero(when(~is_current, col("files"))) - retained).alias("vanished"),
            sum_or_zero(when(is_current & in_previous_crawl, col("changed"))).alias(
                "changed"
            ),
        )
        .withColumnRenamed("reported_at", "crawled_at")
    )


def find_missed_changes(manifest: DataFrame, observations: DataFrame) -> DataFrame:
    """Find observations that differ from the manifest in only date or only size, or cannot be compared.

    The join key for each reason includes the value that must be equal, so a file with many rows on
    both sides costs no more than the pairs that are reported.
    """
    tracked = manifest.select(
        *FILE_KEY, "last_modified", col("size_bytes").alias("tracked_bytes")
    )
    listed = observations.select(
        col("source").alias("source_name"),
        "file_name",
        "modified",
        col("size_bytes").alias("listed_bytes"),
    )

    def explode_by_reason(df: DataFrame, size_col: str, time_col: str) -> DataFrame:
        reason = col("reason")
        return (
            df.dropna(subset=FILE_KEY)
            .distinct()
            .withColumn("reason", explode(lit(["unknown", "date_only", "size_only"])))
            .withColumn("same_size", when(reason == "date_only", col(size_col)))
            .withColumn(
                "same_time",
                when(reason == "size_only", col(time_col).cast("timestamp_ntz")),
            )
        )

    is_incomplete = col("last_modified").isNull() | col("tracked_bytes").isNull()
    pairs = lookup(
        explode_by_reason(listed, "listed_bytes", "modified"),
        explode_by_reason(tracked, "tracked_bytes", "last_modified").filter(
            is_incomplete == (col("reason") == "unknown")
        ),
        [*FILE_KEY, "reason", "same_size", "same_time"],
        how="inner",
        nulls_match=True,
    )
    date_differs = col("modified").cast("date") != col("last_modified")
    size_differs = col("listed_bytes") != col("tracked_bytes")
    return pairs.filter(is_incomplete | date_differs | size_differs).select(
        *FILE_KEY,
        "last_modified",
        "tracked_bytes",
        "modified",
        "listed_bytes",
        "reason",
    )


def summarize_retries(download_log: DataFrame) -> DataFrame:
    """Summarize attempt counts and the first success, if any, for each file with a failed download."""
    attempt_order = struct("attempted_at", "attempt_id")
    failed = ~col("ok")
    first_successes = (
        download_log.filter("ok")
        .groupBy(*FILE_KEY)
        .agg(F.min(attempt_order).alias("success"))
    )
    success_at = F.min("success.attempted_at")
    return (
        lookup(download_log.distinct(), first_successes, FILE_KEY, nulls_match=True)
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(failed).alias("failures"),
            count_if(col("success").isNull() | (attempt_order < col("success"))).alias(
                "failures_before_success"
            ),
            success_at.alias("first_success_at"),
            seconds_between(F.min("attempted_at"), success_at).alias("wait_seconds"),
            max_by("error", when(failed, attempt_order)).alias("last_error"),
            sum_or_zero(when(failed, col("bytes"))).alias("wasted_bytes"),
        )
        .filter(col("failures") > 0)
    )


def find_superseded_releases(manifest: DataFrame) -> DataFrame:
    """Find tracked files for which a newer release has been downloaded."""
    releases = (
        manifest.withColumn("series", series_of(col("file_name")))
        .dropna(subset=["source_name", "series"])
        .groupBy(*FILE_KEY, "series")
        .agg(bool_or("downloaded").alias("downloaded"))
    )
    # After deduplication, a series has one row per release date.
    newer_releases_window = (
        Window.partitionBy("source_name", "series")
        .orderBy(desc("file_name"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    downloaded_name = when(col("downloaded"), col("file_name"))
    return releases.select(
        *FILE_KEY,
        F.max(downloaded_name).over(newer_releases_window).alias("replaced_by"),
        count(downloaded_name).over(newer_releases_window).alias("newer_releases"),
    ).filter(col("newer_releases") > 0)


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of every published file, with validity periods."""
    return build_file_versions(read_table(spark, data_dir, "discovered_files"))


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files added, removed or changed between consecutive crawls."""
    return diff_crawls(read_table(spark, data_dir, "discovered_files"))


def missed_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files changed in the latest crawl that the merge rule would not queue for re-download."""
    observations = get_latest_crawl(read_table(spark, data_dir, "discovered_files"))
    return find_missed_changes(read_table(spark, data_dir, TABLE), observations)


def download_retry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, wait time and wasted bytes for files whose download failed at least once."""
    return summarize_retries(read_table(spark, data_dir, "download_log"))


def superseded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that load jobs can skip because a newer release has been downloaded."""
    return find_superseded_releases(read_table(spark, data_dir, TABLE))


def _with_previous_observation(discovered: DataFrame) -> DataFrame:
    """Deduplicate to one row per file and crawl, and add the file's previous observation."""
    file_window = Window.partitionBy("source", "file_name").orderBy("crawled_at")
    return (
        discovered.filter(col("source").isNotNull())
        .groupBy("source", "file_name", "crawled_at")
        .agg(F.max(struct("modified", "size_bytes")).alias("listed"))
        .withColumns(
            {
                "listed_before": lag("listed").over(file_window),
                "seen_before": lag("crawled_at").over(file_window),
            }
        )
    )
