"""Current fatality records, and the fact table that joins them to their events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    day,
    hour,
    lit,
    minute,
    month,
    second,
    try_make_timestamp_ntz,
    when,
    year,
)

from eventlake.datasets import FATALITIES, RECORD_KEY
from eventlake.functions.timestamps import time_from_fields, year_of
from eventlake.models.events import read_events
from eventlake.models.marts import write_mart
from eventlake.models.staging import stage
from eventlake.operators.lookup import lookup
from eventlake.operators.ranking import last_per_key
from eventlake.sources.archive import read_raw

DEATH_COLUMNS = (
    "event_id",
    "fatality_type",
    "fatality_age",
    "fatality_sex",
    "fatality_location",
    "fatality_date_time",
)
EVENT_COLUMNS = ("episode_id", "event_type", "state", "cz_name", "begin_at")


def get_current_fatalities(
    base: DataFrame, columns: Sequence[str] = DEATH_COLUMNS
) -> DataFrame:
    """Return ``fatality_id`` and the given staged columns of each fatality's latest record by file and line."""
    columns = ["fatality_id", *columns]
    records = stage(base, FATALITIES, columns, RECORD_KEY).filter(
        col("fatality_id").isNotNull()
    )
    return last_per_key(records, ["fatality_id"], RECORD_KEY, columns)


def read_fatalities(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``fatality_id`` and the given columns of the archive's current fatalities."""
    return get_current_fatalities(read_raw(spark, data_dir, FATALITIES), columns)


def fatality_facts(fatalities: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per fatality with its event's location and type. Unmatched fatalities are kept."""
    event_lookup = events.select("event_id", *EVENT_COLUMNS, lit(True).alias("found"))
    days_after = datediff(
        col("fatality_date_time").cast("date"), col("begin_at").cast("date")
    )
    return lookup(fatalities, event_lookup, ["event_id"]).select(
        "fatality_id",
        *DEATH_COLUMNS,
        col("found").isNotNull().alias("event_found"),
        *EVENT_COLUMNS,
        days_after.alias("days_after_begin"),
    )


def derive_death_times(base: DataFrame) -> DataFrame:
    """Derive ``died_at`` for each record, alongside the raw date string and the source used (``taken_from``).

    The source is ``text`` if the date string has a four-digit year. For a shorter year it is ``both``: the string
    with its year taken from ``fat_yearmonth``. If the string cannot be parsed, the separate date ``fields`` are used.
    """
    parsed_time = col("fatality_date_time")
    yearmonth = col("fat_yearmonth")
    full_year = when(yearmonth.between(100_000, 999_999), year_of(yearmonth))
    time_parts = (
        extract(parsed_time) for extract in (month, day, hour, minute, second)
    )
    candidates = {
        "text": when(year(parsed_time) >= 1000, parsed_time),
        "both": try_make_timestamp_ntz(full_year, *time_parts),
        "fields": time_from_fields(yearmonth, col("fat_day"), col("fat_time_hhmm")),
    }
    return stage(base, FATALITIES, keep=[*RECORD_KEY, "fatality_date"]).select(
        *RECORD_KEY,
        "fatality_id",
        "fatality_date",
        coalesce(*candidates.values()).alias("died_at"),
        coalesce(
            *(when(time.isNotNull(), source) for source, time in candidates.items())
        ).alias("taken_from"),
    )


def fatality_time_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return times of death, corrected where staging produced null or a short year (year 62 for ``03/14/62``)."""
    return derive_death_times(read_raw(spark, data_dir, FATALITIES))


def fct_fatalities(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the fatalities mart and overwrite it in the marts layer of the store at ``location``."""
    facts = fatality_facts(
        read_fatalities(spark, data_dir, *DEATH_COLUMNS),
        read_events(spark, data_dir, *EVENT_COLUMNS),
    )
    return write_mart("fct_fatalities", facts, "fatality", location)
