"""Event records with damage amounts, casualties and corrected timestamps, and each event's current record.

An event appears in every release of its batch. Its *current* record is the last by file name, then
line number, regardless of when the files were loaded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    make_dt_interval,
    max_by,
    size,
    struct,
    try_add,
    when,
    zeroifnull,
)

from eventlake.datasets import DETAILS, LOAD_COLUMNS, RECORD_KEY
from eventlake.functions.money import dollars
from eventlake.functions.timestamps import (
    is_century_misread,
    fix_century,
    seconds_between,
    utc_offset_hours,
)
from eventlake.models.staging import stage, staged_column
from eventlake.operators.ranking import last_per_key
from eventlake.sources.archive import read_raw
from eventlake.storage.scratch import work_folder
from eventlake.storage.store import Store


def _total(first: Column, second: Column) -> Column:
    return try_add(zeroifnull(first).cast("bigint"), zeroifnull(second))


def _total_dollars(first: Column, second: Column) -> Column:
    return _total(dollars(first), dollars(second))


# Maps each measure to the function that derives it, followed by its staged input columns.
MEASURES = {
    "begin_at": (fix_century, "begin_date_time", "begin_yearmonth"),
    "end_at": (fix_century, "end_date_time", "end_yearmonth"),
    "deaths": (_total, "deaths_direct", "deaths_indirect"),
    "injuries": (_total, "injuries_direct", "injuries_indirect"),
    "property_dollars": (dollars, "damage_property_raw"),
    "crop_dollars": (dollars, "damage_crops_raw"),
    "damage": (_total_dollars, "damage_property_raw", "damage_crops_raw"),
}

EVENTS = "current_events"
ALL_COLUMNS = (*DETAILS.staged_columns, *MEASURES, *LOAD_COLUMNS)


def build_event_records(
    base: DataFrame, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Return the requested staged columns, measures and pass-through columns for every base table row."""
    measures = {name: MEASURES[name] for name in columns if name in MEASURES}
    required_columns = {
        *columns,
        *(source for _, *sources in measures.values() for source in sources),
    }
    staged = stage(
        base,
        DETAILS,
        [name for name in DETAILS.staged_columns if name in required_columns],
        keep=[
            name
            for name in columns
            if name not in DETAILS.staged_columns and name not in MEASURES
        ],
    )
    measure_exprs = {
        name: derive(*map(col, sources))
        for name, (derive, *sources) in measures.items()
    }
    return staged.select(
        *(
            measure_exprs[name].alias(name) if name in measure_exprs else name
            for name in columns
        )
    )


def deduplicate_events(
    records: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the latest record per non-null ``event_id``, ordered by ``source_file`` and ``line_no``."""
    return last_per_key(
        records.filter(col("event_id").isNotNull()), ["event_id"], RECORD_KEY, columns
    )


def get_current_events(
    base: DataFrame, columns: Sequence[str] = ALL_COLUMNS
) -> DataFrame:
    """Return ``event_id`` and the given columns of each event's current record."""
    columns = list(dict.fromkeys(["event_id", *columns]))
    return deduplicate_events(
        build_event_records(base, list(dict.fromkeys([*columns, *RECORD_KEY]))), columns
    )


def get_current_events_by_type(
    base: DataFrame, types: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Like ``get_current_events``, but only for events whose current ``event_type`` is in ``types``.

    Records of other types cannot be filtered out before deduplication, as they may supersede a matching
    record. Only their id is needed, so their other data columns are nulled to avoid parsing and shuffling them.
    """
    matches_type = staged_column(DETAILS, "event_type").isin(*types)
    masked_columns = {
        name: when(col("wanted"), col(name))
        for name in DETAILS.columns
        if name != "event_id"
    }
    masked_base = base.withColumn("wanted", matches_type).withColumns(masked_columns)
    return get_current_events(masked_base, ["event_type", *columns]).filter(
        col("event_type").isNotNull()
    )


def get_current_events_with_releases(base: DataFrame) -> DataFrame:
    """Return all columns of the current events, plus each event's ``releases`` count and first load timestamp."""
    # Deduplicate before casting, so that records from older releases are never parsed.
    record = struct(*DETAILS.columns, *LOAD_COLUMNS)
    latest_records = (
        base.filter(staged_column(DETAILS, "event_id").isNotNull())
        .groupBy(staged_column(DETAILS, "event_id"))
        .agg(
            max_by(record, struct(*RECORD_KEY)).alias("record"),
            size(collect_set("source_file")).cast("bigint").alias("releases"),
            F.min("etl_inserted_at").alias("first_loaded_at"),
        )
        .select("record.*", "releases", "first_loaded_at")
    )
    return build_event_records(
        latest_records, [*ALL_COLUMNS, "releases", "first_loaded_at"]
    )


def read_events(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    types: Sequence[str] | None = None
) -> DataFrame:
    """Read ``event_id`` and the given columns of the archive's current events, optionally filtered by type."""
    base = read_raw(spark, data_dir, DETAILS)
    return (
        get_current_events(base, columns)
        if types is None
        else get_current_events_by_type(base, types, columns)
    )


def parse_damage_amounts(base: DataFrame) -> DataFrame:
    """Parse each record's damage strings into dollars, setting ``unreadable`` if a non-null value fails to parse."""
    output_columns = [*RECORD_KEY, "event_id", "property_dollars", "crop_dollars"]
    property_dollars = col("property_dollars")
    crop_dollars = col("crop_dollars")
    parse_failed = (
        col("damage_property_raw").isNotNull() & property_dollars.isNull()
    ) | (col("damage_crops_raw").isNotNull() & crop_dollars.isNull())
    return build_event_records(
        base, [*output_columns, "damage_property_raw", "damage_crops_raw"]
    ).select(
        *output_columns,
        _total(property_dollars, crop_dollars).alias("damage"),
        parse_failed.alias("unreadable"),
    )


def correct_event_times(base: DataFrame) -> DataFrame:
    """Return each record's century-corrected begin and end times, duration and UTC begin time."""
    output_columns = [*RECORD_KEY, "event_id", "begin_at", "end_at"]
    offset = utc_offset_hours(col("cz_timezone"))
    return build_event_records(
        base, [*output_columns, "begin_date_time", "begin_yearmonth", "cz_timezone"]
    ).select(
        *output_columns,
        is_century_misread(col("begin_date_time"), col("begin_yearmonth")).alias(
            "century_fixed"
        ),
        seconds_between(col("begin_at"), col("end_at")).alias("duration_seconds"),
        offset.alias("utc_offset_hours"),
        (col("begin_at") - make_dt_interval(hours=offset)).alias("begin_utc"),
    )


def damage_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert damage strings such as ``2.5M`` to dollars for every loaded event record."""
    return parse_damage_amounts(read_raw(spark, data_dir, DETAILS))


def event_time_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of every loaded event record, correcting the century of two-digit years."""
    return correct_event_times(read_raw(spark, data_dir, DETAILS))


def current_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write one record per event to prevent double counting, and return the table's main columns."""
    events = get_current_events_with_releases(read_raw(spark, data_dir, DETAILS))
    stored = Store(spark, location or work_folder(spark, "events")).replace(
        EVENTS, events
    )
    return stored.select(
        "event_id",
        *RECORD_KEY,
        "episode_id",
        "state",
        "year",
        "event_type",
        "begin_at",
        "deaths",
        "injuries",
        "damage",
        "releases",
        "first_loaded_at",
    )
