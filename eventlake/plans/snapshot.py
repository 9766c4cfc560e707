"""Staged tables materialized as a single snapshot.

Filters on a staging view apply to cleaned values, so they cannot be pushed down to the underlying
Parquet files. Filter-heavy queries use these typed tables instead, which are updated in one atomic commit.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from eventlake.datasets import DETAILS, FATALITIES, Dataset
from eventlake.functions.timestamps import year_of
from eventlake.models.staging import stage
from eventlake.storage.store import Draft, Snapshot, Store
from eventlake.tasks import run_concurrently


def write_staged(draft: Draft, dataset: Dataset, base: DataFrame) -> None:
    """Write one staged table. It becomes visible to readers when the draft is committed."""
    properties = {"layer": "staging", "raw_dataset": dataset.name, "grain": "row"}
    draft.write(dataset.name, stage(base, dataset), properties)


def publish_staged(store: Store, base_dfs: Mapping[Dataset, DataFrame]) -> Snapshot:
    """Stage the base tables and publish them atomically."""
    draft = store.begin()
    run_concurrently(
        store.spark, *(partial(write_staged, draft, *item) for item in base_dfs.items())
    )
    return draft.commit()


def count_rows_per_year(snapshot: Snapshot) -> DataFrame:
    """Count a snapshot's rows and distinct events by table and year."""
    year_columns = {
        DETAILS.name: col("year"),
        FATALITIES.name: year_of(col("fat_yearmonth")),
    }
    details_df, fatalities_df = (
        snapshot.read(name).select(
            lit(name).alias("table_name"), year.alias("year"), "event_id"
        )
        for name, year in year_columns.items()
    )
    return (
        details_df.unionByName(fatalities_df)
        .groupBy("table_name", "year")
        .agg(
            count("*").alias("row_count"), count_distinct("event_id").alias("event_ids")
        )
    )
