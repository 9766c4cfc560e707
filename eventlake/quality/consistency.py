"""Consistency audits within records and across datasets."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    day,
    greatest,
    hour,
    lit,
    lpad,
    minute,
    month,
    when,
    year,
    zeroifnull,
)

from eventlake.datasets import DETAILS, FATALITIES, LOCATIONS, RECORD_KEY, Dataset
from eventlake.models.events import build_event_records, read_events
from eventlake.models.fatalities import read_fatalities
from eventlake.models.staging import staged_column
from eventlake.operators.evaluation import evaluated_once
from eventlake.operators.lookup import anti_join
from eventlake.sources.archive import read_raw


def find_orphans(
    details_df: DataFrame, child_dfs: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Return child base table records whose event ID is null or not in any release of the details dataset."""
    event_ids_df = details_df.select(staged_column(DETAILS, "event_id")).distinct()
    child_key_dfs = [
        base_df.select(
            lit(dataset.name).alias("dataset"),
            *RECORD_KEY,
            staged_column(dataset, "event_id"),
        )
        for dataset, base_df in child_dfs.items()
    ]
    reason = when(col("event_id").isNull(), "no_id").otherwise("unknown_event")
    unmatched_df = anti_join(
        reduce(DataFrame.unionByName, child_key_dfs), event_ids_df, ["event_id"]
    )
    return unmatched_df.distinct().withColumn("reason", reason)


def find_death_count_mismatches(
    events_df: DataFrame, fatalities_df: DataFrame
) -> DataFrame:
    """Return events whose reported direct and indirect death counts do not match their fatality records."""
    direct_count, indirect_count = (
        count_if(col("fatality_type") == type_code) for type_code in "DI"
    )
    fatality_counts_df = fatalities_df.groupBy("event_id").agg(
        direct_count.alias("listed_direct"),
        indirect_count.alias("listed_indirect"),
        (count("*") - direct_count - indirect_count).alias("listed_other"),
    )
    reported_counts_df = events_df.select(
        "event_id",
        "state",
        "year",
        zeroifnull("deaths_direct").cast("bigint").alias("reported_direct"),
        zeroifnull("deaths_indirect").cast("bigint").alias("reported_indirect"),
    )
    return (
        reported_counts_df.join(fatality_counts_df.hint("merge"), "event_id", "left")
        .fillna(0, ["listed_direct", "listed_indirect", "listed_other"])
        .filter(
            (col("reported_direct") != col("listed_direct"))
            | (col("reported_indirect") != col("listed_indirect"))
            | (col("listed_other") > 0)
        )
    )


def find_time_inconsistencies(base_df: DataFrame) -> DataFrame:
    """Return records whose timestamps differ from their date and time components, or that end before they begin."""
    component_columns = [
        f"{prefix}_{part}"
        for prefix in ("begin", "end")
        for part in ("yearmonth", "day", "time_hhmm")
    ]
    output_columns = [*RECORD_KEY, "event_id", "begin_at", "end_at"]
    flags = {
        "begin_differs": _differs_from_fields("begin"),
        "end_differs": _differs_from_fields("end"),
        "ends_before_begin": (col("end_at") < col("begin_at")).eqNullSafe(True),
    }
    flagged_df = (
        build_event_records(base_df, [*output_columns, *component_columns])
        .withColumns(flags)
        .drop(*component_columns)
    )
    return evaluated_once(flagged_df).filter(greatest(*flags)).distinct()


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fatality and location records that do not reference a loaded event."""
    child_dfs = {
        dataset: read_raw(spark, data_dir, dataset)
        for dataset in (FATALITIES, LOCATIONS)
    }
    return find_orphans(read_raw(spark, data_dir, DETAILS), child_dfs)


def deaths_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current events whose reported death counts do not match their fatality records."""
    return find_death_count_mismatches(
        read_events(
            spark, data_dir, "state", "year", "deaths_direct", "deaths_indirect"
        ),
        read_fatalities(spark, data_dir, "event_id", "fatality_type"),
    )


def time_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded event records with inconsistent date and time fields."""
    return find_time_inconsistencies(read_raw(spark, data_dir, DETAILS))


def _differs_from_fields(prefix: str) -> Column:
    """Check whether a timestamp differs from its three component fields. False if any of the four is null."""
    timestamp = col(f"{prefix}_at")
    hhmm = lpad((hour(timestamp) * 100 + minute(timestamp)).cast("string"), 4, "0")
    mismatch_count = (
        (col(f"{prefix}_yearmonth") != year(timestamp) * 100 + month(timestamp)).cast(
            "int"
        )
        + (col(f"{prefix}_day") != day(timestamp)).cast("int")
        + (col(f"{prefix}_time_hhmm") != hhmm).cast("int")
    )
    return zeroifnull(mismatch_count) > 0
