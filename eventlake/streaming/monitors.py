"""Streaming monitors for the source server: the latest state of each published file, and download health.

Both jobs aggregate in Spark's state store and upsert only the rows changed by each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.totals import sum_or_zero
from eventlake.storage.store import Draft
from eventlake.streaming.runner import start_updating

LATEST_OBSERVATIONS = "latest_sightings"
DOWNLOAD_HEALTH = "download_health"


def start_latest_sightings(
    discovered: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest observation of each file. Late rows count as crawls but never overwrite newer values."""
    key_columns = ["source", "file_name"]
    latest_df = (
        discovered.filter(col("source").isNotNull())
        .groupBy(*key_columns)
        .agg(
            F.max(struct("crawled_at", "modified", "size_bytes", "url")).alias(
                "newest"
            ),
            # Collect distinct timestamps so a crawl with several rows for the file counts only once.
            collect_set("crawled_at").alias("seen"),
        )
        .select(
            *key_columns,
            "newest.url",
            "newest.modified",
            "newest.size_bytes",
            array_min("seen").alias("first_seen"),
            array_max("seen").alias("last_seen"),
            size("seen").cast("bigint").alias("crawls"),
        )
    )
    return _start_upserting(
        latest_df, location, LATEST_OBSERVATIONS, key_columns, every
    )


def start_download_health(
    log: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Count download attempts and failures per source and day, deduplicated by ``attempt_id``."""
    failure_count = count_if(~col("ok"))
    health_df = (
        log.dropDuplicates(["attempt_id"])
        .groupBy("source_name", col("attempted_at").cast("date").alias("day"))
        .agg(
            count("*").alias("attempts"),
            failure_count.alias("failures"),
            (failure_count / count("*")).alias("failure_rate"),
            sum_or_zero(when(col("ok"), col("bytes"))).alias("bytes_landed"),
        )
    )
    return _start_upserting(
        health_df, location, DOWNLOAD_HEALTH, ["source_name", "day"], every
    )


def _start_upserting(
    aggregated_df: DataFrame,
    location: str,
    table_name: str,
    key_columns: list[str],
    every: str | None,
) -> StreamingQuery:
    def upsert_batch(draft: Draft, updates_df: DataFrame) -> None:
        draft.upsert(table_name, updates_df, key_columns)

    return start_updating(
        aggregated_df, location, upsert_batch, every, output_mode="update"
    )
