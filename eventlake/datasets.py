"""Definitions of the three published datasets: columns, staging types and data quality checks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from eventlake.functions.cleaning import (
    clean_text,
    to_bigint,
    to_double,
    to_hhmm,
    to_int,
)
from eventlake.functions.timestamps import parse_event_time, parse_fatality_time

# Metadata columns added to every loaded record: source file, record number in that file and load timestamp.
LOAD_COLUMNS = {
    "source_file": "string",
    "line_no": "bigint",
    "etl_inserted_at": "timestamp_ntz",
}

# Composite key of a record. It also orders records with the same ID from oldest to newest release.
RECORD_KEY = ("source_file", "line_no")


@dataclass(frozen=True, eq=False)
class Dataset:
    """Schema and validation rules for one type of published file.

    ``name`` is also the source name in the catalog and the subfolder of the landing folder.
    ``columns`` maps each source column to its staging function, and ``renamed`` maps source names
    to staged names where they differ. ``not_null`` lists columns that must be non-null after staging,
    and ``required_columns`` lists those that must be present in file headers.
    """

    name: str
    columns: Mapping[str, Callable[[Column], Column]]
    renamed: Mapping[str, str] = field(default_factory=dict)
    not_null: tuple[str, ...] = ()
    required_columns: tuple[str, ...] = ()
    min_rows: int = 1

    @property
    def base_table(self) -> str:
        return f"base_{self.name}"

    @property
    def staging_view(self) -> str:
        return f"stg_{self.name}"

    @property
    def staged_columns(self) -> dict[str, str]:
        """Mapping of staged column names to source column names, in staged column order."""
        return {self.renamed.get(name, name): name for name in self.columns}

    @property
    def typed_columns(self) -> list[str]:
        """Source columns that are cast to numeric or timestamp types during staging."""
        return [
            name
            for name, converter in self.columns.items()
            if converter not in (clean_text, to_hhmm)
        ]


DETAILS = Dataset(
    name="details",
    # Columns of an event details file and their type converters.
    columns={
        "episode_id": to_bigint,
        "event_id": to_bigint,
        "begin_yearmonth": to_int,
        "begin_day": to_int,
        "begin_time": to_hhmm,
        "end_yearmonth": to_int,
        "end_day": to_int,
        "end_time": to_hhmm,
        "state": clean_text,
        "state_fips": to_int,
        "year": to_int,
        "month_name": clean_text,
        "event_type": clean_text,
        "cz_type": clean_text,
        "cz_fips": to_int,
        "cz_name": clean_text,
        "wfo": clean_text,
        "begin_date_time": parse_event_time,
        "cz_timezone": clean_text,
        "end_date_time": parse_event_time,
        "injuries_direct": to_int,
        "injuries_indirect": to_int,
        "deaths_direct": to_int,
        "deaths_indirect": to_int,
        "damage_property": clean_text,
        "damage_crops": clean_text,
        "source": clean_text,
        "magnitude": to_double,
        "magnitude_type": clean_text,
        "flood_cause": clean_text,
        "category": clean_text,
        "tor_f_scale": clean_text,
        "tor_length": to_double,
        "tor_width": to_double,
        "tor_other_wfo": clean_text,
        "tor_other_cz_state": clean_text,
        "tor_other_cz_fips": to_int,
        "tor_other_cz_name": clean_text,
        "begin_range": to_double,
        "begin_azimuth": clean_text,
        "begin_location": clean_text,
        "end_range": to_double,
        "end_azimuth": clean_text,
        "end_location": clean_text,
        "begin_lat": to_double,
        "begin_lon": to_double,
        "end_lat": to_double,
        "end_lon": to_double,
        "episode_narrative": clean_text,
        "event_narrative": clean_text,
        "data_source": clean_text,
    },
    renamed={
        "begin_time": "begin_time_hhmm",
        "end_time": "end_time_hhmm",
        "damage_property": "damage_property_raw",
        "damage_crops": "damage_crops_raw",
    },
    not_null=("event_id", "begin_date_time", "event_type"),
)

FATALITIES = Dataset(
    name="fatalities",
    # Columns of a fatalities file and their type converters.
    columns={
        "fatality_id": to_bigint,
        "event_id": to_bigint,
        "fat_yearmonth": to_int,
        "fat_day": to_int,
        "fat_time": to_hhmm,
        "fatality_type": clean_text,
        "fatality_age": to_int,
        "fatality_sex": clean_text,
        "fatality_location": clean_text,
        "fatality_date": parse_fatality_time,
        "event_yearmonth": to_int,
    },
    renamed={"fat_time": "fat_time_hhmm", "fatality_date": "fatality_date_time"},
    required_columns=("EVENT_ID", "FATALITY_ID"),
)

LOCATIONS = Dataset(
    name="locations",
    # Columns of a locations (track points) file and their type converters.
    columns={
        "yearmonth": to_int,
        "episode_id": to_bigint,
        "event_id": to_bigint,
        "location_index": to_int,
        "location_range": to_double,
        "azimuth": clean_text,
        "location_name": clean_text,
        "latitude": to_double,
        "longitude": to_double,
    },
)

DATASETS = {dataset.name: dataset for dataset in (DETAILS, FATALITIES, LOCATIONS)}
