"""Base tables: the records from all of a dataset's landed files, stored as strings with a load timestamp.

Each table is materialized before it is read. This pins the load timestamp and decompresses the gzip
files once instead of on every query.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from eventlake.datasets import DETAILS, FATALITIES, LOCATIONS, Dataset
from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.sources import gzip_csv, landing
from eventlake.sources.archive import AS_OF, read_table
from eventlake.storage.scratch import work_folder
from eventlake.storage.store import Draft, Store


@dataclass(frozen=True)
class LoadStats:
    """File and record counts for a base table load."""

    files: int = 0
    readable_files: int = 0
    records: int = 0


def to_base_rows(scanned: DataFrame, loaded_at: Column) -> DataFrame:
    """Convert scanned records to the base table schema."""
    return gzip_csv.records(scanned).withColumn("etl_inserted_at", loaded_at)


def base_properties(dataset: Dataset) -> dict[str, str]:
    return {"layer": "base", "raw_dataset": dataset.name, "grain": "row"}


def write_base(
    draft: Draft, dataset: Dataset, files: str | DataFrame, run_at: datetime
) -> LoadStats:
    """Overwrite the dataset's base table from files that match a pattern or are listed in a DataFrame.

    A folder is listed by a single task, so for a very large one pass the result of ``landing.locate_files``.
    The table has the dataset's columns; any extra columns in a file header go into the
    ``other_columns`` map. Malformed records and unreadable files are skipped. Raises
    ``FileNotFoundError`` if no files are found.
    """
    listing = (
        landing.find_files(draft.store.spark, files)
        if isinstance(files, str)
        else files
    )
    partitioned_files, file_count = landing.repartition_by_size(listing)
    if not file_count:
        raise FileNotFoundError(f"No file of {dataset.name} in {files}")
    counts = Observation()
    scanned = gzip_csv.scan_files(partitioned_files, list(dataset.columns)).observe(
        counts,
        count_if(col("kind") == gzip_csv.HEADER).alias("readable_files"),
        count_if(col("kind") == gzip_csv.RECORD).alias("records"),
    )
    draft.write(
        dataset.base_table,
        to_base_rows(scanned, timestamp_ntz_literal(run_at)),
        base_properties(dataset),
    )
    return LoadStats(file_count, **counts.get)


def load_base(
    store: Store,
    dataset: Dataset,
    landing_folder: str,
    pattern: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load one base table from the dataset's landing folder, or from ``pattern`` if given."""
    draft = store.begin()
    pattern = pattern or landing.default_data_pattern(landing_folder, dataset.name)
    write_base(draft, dataset, pattern, run_at or datetime.now())
    return draft.commit().read(dataset.base_table)


def base_load_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event details base table from the archive's landed files."""
    return _load_from_archive(spark, data_dir, DETAILS)


def base_load_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fatalities base table from the archive's landed files."""
    return _load_from_archive(spark, data_dir, FATALITIES)


def base_load_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the locations (track points) base table from the archive's landed files."""
    return _load_from_archive(spark, data_dir, LOCATIONS)


def _load_from_archive(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    landed_files = read_table(spark, data_dir, "landed_files").filter(
        col("source_name") == dataset.name
    )
    folder = landing.write_landing_folder(landed_files, work_folder(spark, "landing"))
    table = load_base(
        Store(spark, work_folder(spark, "base")), dataset, folder, run_at=AS_OF
    )
    return table.select(*dataset.columns, "source_file", "etl_inserted_at")
