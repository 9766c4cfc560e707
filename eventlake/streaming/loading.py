"""Streaming jobs that ingest landed files and stage the loaded records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventlake.datasets import DETAILS, LOAD_COLUMNS, RECORD_KEY, Dataset
from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.models.base import to_base_rows
from eventlake.models.events import build_event_records
from eventlake.models.staging import stage, staged_column
from eventlake.operators.lookup import anti_join
from eventlake.operators.totals import literal_rows, narrowed, sum_columns, widened
from eventlake.sources import gzip_csv, landing
from eventlake.sources.archive import SCHEMAS
from eventlake.storage.files import make_folder
from eventlake.storage.scratch import cached
from eventlake.storage.store import Draft, Snapshot, Store
from eventlake.streaming.runner import start_updating

NOTIFICATION_SCHEMA = "source_name string, file_name string, path string, bytes bigint"
CLEAN = "clean"
QUARANTINE = "quarantine"


def publish_file_notifications(files: DataFrame, location: str) -> None:
    """Notify the job at ``location`` of files listed by ``landing``, skipping those already published.

    The job reads these notifications instead of the landing directory, where Spark would ignore file
    names starting with a dot or an underscore. A running job picks them up in its next micro-batch.
    """
    spark = files.sparkSession
    notification_dir = f"{location}/announced"
    make_folder(spark, notification_dir)
    new_files = anti_join(
        files,
        spark.read.schema(NOTIFICATION_SCHEMA).parquet(notification_dir),
        ["source_name", "file_name"],
    )
    new_files.write.mode("append").parquet(notification_dir)


def watch_landing(
    spark: SparkSession, landing_dir: str, source_name: str, location: str
) -> DataFrame:
    """Publish notifications for the source's existing data files, and return the stream of all notifications."""
    publish_file_notifications(
        landing.find_files(
            spark, landing.default_data_pattern(landing_dir, source_name)
        ),
        location,
    )
    return spark.readStream.schema(NOTIFICATION_SCHEMA).parquet(f"{location}/announced")


def start_loading(
    files: DataFrame,
    location: str,
    dataset: Dataset = DETAILS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each streamed file's records to the base table exactly once, parsed as in a batch load."""

    def load_batch(draft: Draft, batch: DataFrame) -> None:
        partitioned_files, file_count = landing.repartition_by_size(batch)
        if file_count:
            scanned_df = gzip_csv.scan_files(partitioned_files, list(dataset.columns))
            draft.append(
                dataset.base_table,
                to_base_rows(scanned_df, timestamp_ntz_literal(datetime.now())),
            )

    return start_updating(files, location, load_batch, every)


def read_loaded(
    spark: SparkSession, location: str, dataset: Dataset = DETAILS
) -> DataFrame:
    """Read the base table written by ``start_loading``, as of the last committed micro-batch."""
    snapshot = Store(spark, location).snapshot()
    if dataset.base_table in snapshot:
        return snapshot.read(dataset.base_table)
    return literal_rows(spark, [], SCHEMAS[f"raw_{dataset.name}"])


def totals_per_file(base_df: DataFrame) -> DataFrame:
    """Return the row count, distinct event count and total damage for each loaded event file."""
    return (
        build_event_records(base_df, ["source_file", "event_id", "damage"])
        .transform(widened, "damage")
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_ids"),
            *sum_columns("damage"),
        )
        .transform(narrowed, "damage")
    )


def start_staging(
    records: DataFrame,
    location: str,
    dataset: Dataset = DETAILS,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate records and stage them into ``clean``, routing not-null violations to ``quarantine``.

    Quarantined rows keep their raw values, and ``verdict`` lists the required columns that were null.
    """
    null_columns = (
        when(staged_column(dataset, name).isNull(), name) for name in dataset.not_null
    )
    validated_df = records.dropDuplicates(list(RECORD_KEY)).withColumn(
        "verdict", concat_ws(",", *null_columns)
    )
    is_valid = col("verdict") == ""

    def route_batch(draft: Draft, batch: DataFrame) -> None:
        with cached(batch):
            draft.append(
                CLEAN, stage(batch.filter(is_valid), dataset, keep=list(LOAD_COLUMNS))
            )
            draft.append(QUARANTINE, batch.filter(~is_valid))

    return start_updating(validated_df, location, route_batch, every)


def count_outcomes_per_month(snapshot: Snapshot) -> DataFrame:
    """Count records and files by load month and validation result (clean, or the quarantine reason)."""
    clean_df = snapshot.read(CLEAN).select(*LOAD_COLUMNS, lit("clean").alias("verdict"))
    load_month = trunc(col("etl_inserted_at").cast("date"), "month").alias("load_month")
    return (
        clean_df.unionByName(snapshot.read(QUARANTINE).select(clean_df.columns))
        .groupBy(load_month, "verdict")
        .agg(count("*").alias("records"), count_distinct("source_file").alias("files"))
    )
