"""Incrementally maintained dashboard totals that reflect corrections.

A new release can move an event to another state or year, which requires retracting its previous
contribution. Streaming aggregations do not support retractions, so the job stores each event's
contribution and applies only each micro-batch's deltas to the totals. Both tables commit atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from eventlake.datasets import RECORD_KEY
from eventlake.models.events import build_event_records, deduplicate_events
from eventlake.operators.totals import narrowed, sum_columns
from eventlake.storage.scratch import cached
from eventlake.storage.store import Draft, Snapshot
from eventlake.streaming.event_state import SORT_BY_EVENT_ID, filter_to_batch_events
from eventlake.streaming.runner import start_updating

REGION_TOTALS = "region_totals"
EVENT_CONTRIBUTIONS = "event_shares"

_GROUP_KEY = ("state", "year")
_MEASURE_COLUMNS = ("events", "deaths", "injuries", "damage")


def start_region_totals(
    records: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Maintain event, casualty and damage totals per state and year from the latest record of each event."""
    columns = ["event_id", *RECORD_KEY, *_GROUP_KEY, "deaths", "injuries", "damage"]
    contributions = build_event_records(records, columns).withColumn("events", lit(1))
    return start_updating(contributions, location, _apply_contributions, every)


def read_region_totals(snapshot: Snapshot) -> DataFrame:
    """Read the dashboard totals. Damage is null while its total overflows a bigint."""
    return narrowed(snapshot.read(REGION_TOTALS), "damage")


def _apply_contributions(draft: Draft, batch: DataFrame) -> None:
    if EVENT_CONTRIBUTIONS not in draft:
        _write_totals(
            draft,
            draft.write(
                EVENT_CONTRIBUTIONS, deduplicate_events(batch), SORT_BY_EVENT_ID
            ),
        )
        return
    with cached(deduplicate_events(batch)) as incoming_df, cached(
        filter_to_batch_events(draft.read(EVENT_CONTRIBUTIONS), incoming_df)
    ) as state_df:
        # If the stored record is still the latest, it is retracted and re-added, for a net change of zero.
        contributions = draft.upsert(
            EVENT_CONTRIBUTIONS,
            deduplicate_events(incoming_df.unionByName(state_df)),
            ["event_id"],
        )
        retractions = state_df.withColumns(
            {name: -col(name) for name in _MEASURE_COLUMNS}
        )
        deltas = contributions.unionByName(retractions).select(
            *_GROUP_KEY, *_MEASURE_COLUMNS
        )
        _write_totals(draft, draft.read(REGION_TOTALS).unionByName(deltas))


def _write_totals(draft: Draft, measures_df: DataFrame) -> None:
    # Store damage as a decimal so an extreme value cannot fail a batch on overflow and can be retracted exactly.
    decimal_df = measures_df.withColumn("damage", col("damage").cast("decimal(38,0)"))
    totals = decimal_df.groupBy(*_GROUP_KEY).agg(*sum_columns(*_MEASURE_COLUMNS))
    draft.write(REGION_TOTALS, totals.filter(col("events") > 0))
