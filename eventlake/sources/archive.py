"""Read from an archive: a folder with one Parquet table per job input.

An archive is a point-in-time snapshot of the catalog, crawls, manifest, download log, server
responses, landed files and loaded records. Every named query takes its path as ``data_dir``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from eventlake.datasets import DATASETS, LOAD_COLUMNS, Dataset

# Default "current time" for jobs that read an archive, fixed to keep their results reproducible.
AS_OF = datetime(2025, 3, 10, 7)


def _raw_schema(dataset: Dataset) -> str:
    types = dict.fromkeys(dataset.columns, "string") | LOAD_COLUMNS
    return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())


SCHEMAS = {
    "source_catalog": (
        "name string, url string, prefix string, suffixes array<string>, description string, "
        "type string"
    ),
    "listing_pages": "fetch_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "discovered_files": (
        "file_name string, source string, url string, modified timestamp_ntz, size_bytes bigint, "
        "crawled_at timestamp_ntz"
    ),
    "file_tracker": (
        "file_name string, url string, last_modified date, source_name string, size_bytes bigint, "
        "date_discovered timestamp_ntz, downloaded boolean, date_downloaded timestamp_ntz"
    ),
    "download_log": (
        "attempt_id bigint, file_name string, source_name string, attempted_at timestamp_ntz, "
        "ok boolean, bytes bigint, error string"
    ),
    "remote_files": "url string, body binary",
    "landed_files": "file_name string, source_name string, landed_at timestamp_ntz, body binary",
    "county_outlines": (
        "county_id bigint, state_fips int, cz_fips int, cz_name string, "
        "rings array<array<struct<lat: double, lon: double>>>"
    ),
    **{f"raw_{name}": _raw_schema(dataset) for name, dataset in DATASETS.items()},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's raw records, with all source columns as strings."""
    return read_table(spark, data_dir, f"raw_{dataset.name}")
