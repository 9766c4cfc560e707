"""Event version history (SCD Type 2), for point-in-time dashboard queries.

After each load, the effective record is the latest loaded so far, ordered by file name and then line.
Neither a late-arriving older release nor a newer release with an identical record creates a version.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from eventlake.datasets import DETAILS, LOAD_COLUMNS, RECORD_KEY
from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.models.events import MEASURES, build_event_records
from eventlake.operators.ranking import last_per_key
from eventlake.sources.archive import read_raw
from eventlake.storage.scratch import work_folder
from eventlake.storage.store import Store

VERSIONS = "event_versions"

# Skew threshold (about 10 MB): events with more records are deduplicated before being shuffled to one task.
CROWDED_RECORDS = 10_000
# Only this many of the largest skewed events are handled, so any other holds under 0.1% of all records.
CROWDED_EVENTS = 1_000


def event_versions(base: DataFrame) -> DataFrame:
    """Return one row per event ``version``, with ``valid_from``, ``valid_to`` and ``changed_columns``.

    Changed columns are listed by source name, sorted. Staged values are compared, so padding is ignored.
    Event ids are scanned eagerly to detect skew.
    """
    columns = DETAILS.staged_columns
    records = build_event_records(base, [*columns, *LOAD_COLUMNS]).filter(
        col("event_id").isNotNull()
    )
    if skewed_ids := _find_skewed_event_ids(records):
        is_skewed = col("event_id").isin(skewed_ids)
        records = records.filter(~is_skewed).unionByName(
            _get_latest_per_load(records.filter(is_skewed))
        )
    # The per-load deduplication and all window functions share one shuffle and sort.
    latest_per_load_df = _get_latest_per_load(records.repartition("event_id"))

    event_window = Window.partitionBy("event_id").orderBy("etl_inserted_at")
    record_key = struct(*RECORD_KEY)
    previous = col("before")
    column_diffs = (
        when(~previous[name].eqNullSafe(col(name)), columns[name])
        for name in sorted(columns, key=columns.get)
    )
    changed_columns = when(previous.isNull(), array()).otherwise(
        array_compact(array(*column_diffs))
    )
    return (
        latest_per_load_df.withColumn(
            "in_force", record_key == F.max(record_key).over(event_window)
        )
        .filter("in_force")
        .withColumn("before", lag(struct(*columns)).over(event_window))
        .withColumn("changed_columns", changed_columns)
        .filter(previous.isNull() | (previous != struct(*columns)))
        .select(
            *columns,
            *(
                derive(*map(col, source_columns)).alias(name)
                for name, (derive, *source_columns) in MEASURES.items()
            ),
            *RECORD_KEY,
            col("etl_inserted_at").alias("valid_from"),
            "changed_columns",
            row_number().over(event_window).alias("version"),
            lead("etl_inserted_at").over(event_window).alias("valid_to"),
        )
    )


def get_events_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot, usable as current events. Loads at exactly ``as_of`` are included."""
    as_of_ts = timestamp_ntz_literal(as_of)
    return versions.filter(
        (col("valid_from") <= as_of_ts)
        & (col("valid_to").isNull() | (col("valid_to") > as_of_ts))
    )


def event_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all event versions with their validity intervals and return the main columns."""
    store = Store(spark, location or work_folder(spark, "events"))
    versions = store.replace(
        VERSIONS, event_versions(read_raw(spark, data_dir, DETAILS))
    )
    validity_columns = ("valid_from", "valid_to")
    fact_columns = ("state", "event_type", "deaths", "injuries", "damage")
    return versions.select(
        "event_id",
        "version",
        *validity_columns,
        "source_file",
        *fact_columns,
        "changed_columns",
    )


def _get_latest_per_load(records: DataFrame) -> DataFrame:
    return last_per_key(records, ["event_id", "etl_inserted_at"], RECORD_KEY)


def _find_skewed_event_ids(records: DataFrame) -> list[int]:
    skewed_df = (
        records.groupBy("event_id").count().filter(col("count") > CROWDED_RECORDS)
    )
    return [
        row.event_id for row in skewed_df.orderBy(desc("count")).take(CROWDED_EVENTS)
    ]
