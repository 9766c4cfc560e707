"""Streaming left outer join of fatalities to events within a load-time window, in either arrival order.

Spark's stream-stream outer join requires a watermark, which would drop matches from late files, so
both sides are kept in a state table instead. Each micro-batch reads the state for its event ids to
deduplicate its rows and join the new ones. It appends the matches and deletes newly matched
fatalities from the unmatched table. Records with a null event id cannot match and skip the join;
such fatalities are upserted directly into the unmatched table, replacing any duplicate.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from eventlake.datasets import DETAILS, FATALITIES, LOAD_COLUMNS, RECORD_KEY
from eventlake.models.staging import stage
from eventlake.operators.lookup import lookup, anti_join
from eventlake.storage.scratch import cached
from eventlake.storage.store import Draft, Snapshot
from eventlake.streaming.event_state import SORT_BY_EVENT_ID, filter_to_batch_events
from eventlake.streaming.runner import start_updating

RECORDS = "records"
MATCHED = "matched"
UNMATCHED = "alone"

_DEATH_KEY = ("fatality_file", "fatality_line")
_DEATH_COLUMNS = (*_DEATH_KEY, "fatality_id", "event_id")
_EVENT_COLUMNS = ("details_file", "details_line", "state", "event_type")


def start_fatality_join(
    fatalities: DataFrame,
    details: DataFrame,
    location: str,
    days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that joins fatalities to events on event id, with load times at most ``days`` apart."""
    deaths = stage(
        fatalities, FATALITIES, ["fatality_id", "event_id"], list(LOAD_COLUMNS)
    )
    events = stage(
        details, DETAILS, ["event_id", "state", "event_type"], list(LOAD_COLUMNS)
    )
    records = deaths.withColumn("is_death", lit(True)).unionByName(
        events.withColumn("is_death", lit(False)), allowMissingColumns=True
    )
    return start_updating(records, location, partial(_apply_records, days), every)


def read_joined_rows(snapshot: Snapshot) -> DataFrame:
    """Return one row per match, plus one row with null event columns per unmatched fatality."""
    return snapshot.read(MATCHED).unionByName(
        snapshot.read(UNMATCHED), allowMissingColumns=True
    )


def _apply_records(days: int, draft: Draft, batch: DataFrame) -> None:
    dedup_key = ["is_death", *RECORD_KEY]
    has_id = col("event_id").isNotNull()
    with cached(
        batch.filter(has_id | col("is_death")).dropDuplicates(dedup_key)
    ) as incoming_df:
        if RECORDS not in draft:
            draft.write(RECORDS, incoming_df.limit(0), SORT_BY_EVENT_ID)
        with cached(
            filter_to_batch_events(draft.read(RECORDS), incoming_df.filter(has_id))
        ) as state_df:
            new_df = draft.append(
                RECORDS, anti_join(incoming_df.filter(has_id), state_df, dedup_key)
            )
            matched_df = _join_deaths_to_events(
                new_df, new_df.unionByName(state_df), days
            ).union(_join_deaths_to_events(state_df, new_df, days))
            matched_keys = (
                draft.append(MATCHED, matched_df).select(*_DEATH_KEY).distinct()
            )
        null_id_df = _select_deaths(incoming_df.filter(~has_id)).select(*_DEATH_COLUMNS)
        unmatched_df = anti_join(
            _select_deaths(new_df).select(*_DEATH_COLUMNS), matched_keys, _DEATH_KEY
        ).union(null_id_df)
        draft.upsert(
            UNMATCHED,
            unmatched_df,
            _DEATH_KEY,
            replaced=matched_keys.union(null_id_df.select(*_DEATH_KEY)),
        )


def _select_deaths(records: DataFrame) -> DataFrame:
    deaths = records.filter("is_death").select(
        *RECORD_KEY, "fatality_id", "event_id", "etl_inserted_at"
    )
    return deaths.toDF(*_DEATH_COLUMNS, "death_loaded_at")


def _join_deaths_to_events(
    death_side: DataFrame, event_side: DataFrame, days: int
) -> DataFrame:
    """Join on event id and a ``days``-wide time bucket to avoid comparing releases loaded far apart."""

    def time_bucket(timestamp_column: str) -> Column:
        return floor(unix_date(col(timestamp_column).cast("date")) / days)

    deaths = _select_deaths(death_side).withColumn(
        "period",
        explode(
            sequence(
                time_bucket("death_loaded_at") - 1, time_bucket("death_loaded_at") + 1
            )
        ),
    )
    events = (
        event_side.filter(~col("is_death"))
        .select(
            *RECORD_KEY,
            "state",
            "event_type",
            "event_id",
            "etl_inserted_at",
            time_bucket("etl_inserted_at")
        )
        .toDF(*_EVENT_COLUMNS, "event_id", "event_loaded_at", "period")
    )
    load_time_diff = F.abs(col("death_loaded_at") - col("event_loaded_at"))
    return (
        lookup(deaths, events, ["event_id", "period"], "inner")
        .filter(load_time_diff <= make_dt_interval(days=lit(days)))
        .select(*_DEATH_COLUMNS, *_EVENT_COLUMNS)
    )
