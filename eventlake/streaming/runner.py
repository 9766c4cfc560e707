"""Run streaming queries that write to the table store with exactly-once semantics.

Each job keeps its tables and checkpoint under one ``location`` and resumes from that checkpoint
when restarted with the same location. No job sets a watermark, because files can be loaded months
late and late data must not be dropped.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventlake.sources.archive import SCHEMAS
from eventlake.storage.store import Draft, Store

# State grows with the number of keys, so keep it on disk in RocksDB and checkpoint only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum micro-batch size when processing a backlog. This limits the data reprocessed after a restart
# and the number of rows with the same key that a task handles at once.
BYTES_PER_BATCH = 32 << 30


def read_parquet_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=BYTES_PER_BATCH
    ).parquet(path)


def start(
    spark: SparkSession, writer: DataStreamWriter, location: str, every: str | None
) -> StreamingQuery:
    """Process available data and stop, or keep running if ``every`` sets a trigger interval (e.g. ``"5 minutes"``)."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _temporary_defaults(spark, STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{location}/progress")
            .trigger(**trigger)
            .start()
        )


def start_updating(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to the store at ``location`` using ``process_batch``, with one commit per batch."""
    # Read stored tables in the caller's session. A stateful stream's session disables adaptive query
    # execution, so it cannot split skewed join partitions.
    store = Store(stream.sparkSession, location)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.begin()
        if batch_id <= draft.notes.get("batch", -1):
            # Already committed but not checkpointed: replay to a no-op sink so the state store catches up.
            batch.write.format("noop").mode("append").save()
            return
        process_batch(draft, batch)
        draft.commit(batch=batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(stream.sparkSession, writer, location, every)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the user has not set, so a new query's cloned session inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
