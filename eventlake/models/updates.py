"""Incremental updates of stored tables from newly landed files, writing only what changed."""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from eventlake.datasets import DETAILS, Dataset
from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.models.base import base_properties, to_base_rows
from eventlake.models.events import EVENTS, get_current_events
from eventlake.models.releases import fingerprint
from eventlake.models.staging import staged_column
from eventlake.operators.lookup import lookup
from eventlake.operators.totals import sum_or_zero
from eventlake.sources import gzip_csv
from eventlake.sources.archive import AS_OF, read_raw, read_table
from eventlake.sources.landing import filter_data_files
from eventlake.storage.scratch import materialize, work_folder
from eventlake.storage.store import Draft, Store


def upsert_events(
    store: Store, files: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Upsert event files into the current events table and return each changed id with its ``action``.

    A record replaces the stored one unless that came from a later release, so late-arriving releases
    never overwrite newer data. Unchanged rows keep their load timestamp, which makes the upsert
    idempotent. No rows are deleted.

    Stored records are compared by fingerprint to avoid shuffling their narrative columns.
    """
    draft = store.begin()
    scanned_df = gzip_csv.scan_files(files, list(DETAILS.columns))
    updates_df = get_current_events(
        to_base_rows(scanned_df, timestamp_ntz_literal(run_at or datetime.now()))
    )
    target_df = draft.read(EVENTS) if EVENTS in draft else updates_df.limit(0)
    content_hash = fingerprint(updates_df.drop("etl_inserted_at").columns)
    existing_df = target_df.select(
        "event_id",
        struct("source_file", "etl_inserted_at", content_hash.alias("content")).alias(
            "old"
        ),
    )
    preserved_load_time = when(
        content_hash == col("old.content"), col("old.etl_inserted_at")
    )
    # Ids are unique on both sides, so there is no skew and the join can reuse the deduplication shuffle.
    changes_df = (
        updates_df.join(existing_df.hint("merge"), "event_id", "left")
        .filter(col("old").isNull() | (col("source_file") >= col("old.source_file")))
        .withColumn(
            "etl_inserted_at", preserved_load_time.otherwise(col("etl_inserted_at"))
        )
    )
    upserted_df = draft.upsert(
        EVENTS, changes_df.select(updates_df.columns), ["event_id"]
    )
    draft.commit()
    existing_ids_df = target_df.select("event_id", lit("updated").alias("action"))
    return lookup(upserted_df.select("event_id"), existing_ids_df, ["event_id"]).fillna(
        "inserted"
    )


def reload_files(
    store: Store, dataset: Dataset, files: DataFrame, run_at: datetime | None = None
) -> DataFrame:
    """Replace the base table rows of each readable file and return the reloaded ``source_file`` values.

    All files are replaced in one commit. If a file has no records, its existing rows are deleted.
    """
    draft = store.begin()
    reloaded_df, _ = replace_files(draft, dataset, files, run_at or datetime.now())
    draft.commit()
    return reloaded_df


def replace_files(
    draft: Draft, dataset: Dataset, files: DataFrame, run_at: datetime
) -> tuple[DataFrame, int]:
    """Stage the changes that ``reload_files`` commits; return the ``source_file`` values and new row count."""
    observation = Observation()
    is_header = col("kind") == gzip_csv.HEADER
    is_record = col("kind") == gzip_csv.RECORD
    scanned_df = materialize(
        gzip_csv.scan_files(files, list(dataset.columns)).observe(
            observation,
            count_if(is_header).alias("files"),
            count_if(is_record).alias("records"),
        )
    )
    reloaded_df = scanned_df.filter(is_header).select(
        col("file_name").alias("source_file")
    )
    base_df = to_base_rows(scanned_df, timestamp_ntz_literal(run_at))
    draft.upsert(
        dataset.base_table,
        base_df,
        ["source_file"],
        replaced=reloaded_df,
        replaced_count=observation.get["files"],
    )
    return reloaded_df, observation.get["records"]


def upsert_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed releases and return the current events with the action applied to each."""
    store = Store(spark, work_folder(spark, "events"))
    store.replace(EVENTS, get_current_events(read_raw(spark, data_dir, DETAILS)))
    files = filter_data_files(read_table(spark, data_dir, "landed_files"), DETAILS.name)
    actions_df = upsert_events(store, files, AS_OF)
    action = coalesce("action", lit("kept")).alias("action")
    return lookup(store.read(EVENTS), actions_df, ["event_id"]).select(
        "event_id",
        action,
        "source_file",
        "state",
        "year",
        "event_type",
        "begin_at",
        "injuries",
        "damage",
    )


def reload_changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the landed event files into the base table and return per-file row counts before and after."""
    store = Store(spark, work_folder(spark, "base"))
    before_df = store.replace(
        DETAILS.base_table, read_raw(spark, data_dir, DETAILS), base_properties(DETAILS)
    )
    files = filter_data_files(read_table(spark, data_dir, "landed_files"), DETAILS.name)
    reloaded_df = reload_files(store, DETAILS, files, AS_OF).withColumn(
        "reloaded", lit(True)
    )

    before_counts_df = before_df.groupBy("source_file").agg(
        count("*").alias("rows_before")
    )
    after_counts_df = (
        store.read(DETAILS.base_table)
        .groupBy("source_file")
        .agg(
            count("*").alias("rows_after"),
            count_distinct(staged_column(DETAILS, "event_id")).alias("event_ids_after"),
        )
    )
    action = (
        when(count("reloaded") == 0, "kept")
        .when(count("rows_before") == 0, "added")
        .otherwise("replaced")
    )
    count_columns = ("rows_before", "rows_after", "event_ids_after")
    return (
        before_counts_df.unionByName(after_counts_df, allowMissingColumns=True)
        .unionByName(reloaded_df, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            action.alias("action"),
            *(sum_or_zero(name).alias(name) for name in count_columns)
        )
    )
