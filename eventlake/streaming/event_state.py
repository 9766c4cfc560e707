"""Tables in which a streaming job remembers something about every event.

Their files are sorted by event id, and the ids of a release lie close together. A batch therefore
asks only for the ranges that its ids fall into, and Parquet's statistics skip the rest of the history.
"""

import operator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from eventlake.operators.lookup import semi_join

SORT_BY_EVENT_ID = {"sorted_by": "event_id"}

# A range holds 2**12 ids, or as many more as it takes to cover a batch with this many ranges.
RANGE_BITS = 12
MAX_RANGES = 128


def filter_to_batch_events(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows with an ``event_id`` of the batch, which has no null ones."""
    for bits in count(RANGE_BITS, 4):
        ranges = batch.groupBy(shiftright("event_id", bits)).agg(
            F.min("event_id"), F.max("event_id"), F.count("*")
        )
        ranges = ranges.limit(MAX_RANGES + 1).collect()
        if len(ranges) <= MAX_RANGES:
            nearby = stored.filter(
                _any_of(
                    [col("event_id").between(low, high) for _, low, high, _ in ranges]
                )
            )
            return semi_join(
                nearby, batch, ["event_id"], table_rows=sum(rows for *_, rows in ranges)
            )


def _any_of(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
