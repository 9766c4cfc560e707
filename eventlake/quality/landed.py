"""Audits of landed files: malformed records, schema drift and manifest reconciliation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bool_or,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    when,
    zeroifnull,
)

from eventlake.datasets import DATASETS, Dataset
from eventlake.functions.file_names import PARTIAL_SUFFIX
from eventlake.ingest.manifest import FILE_KEY, TABLE
from eventlake.operators.totals import sum_columns
from eventlake.sources import gzip_csv
from eventlake.sources.archive import read_raw, read_table
from eventlake.sources.gzip_csv import HEADER, LONG, RECORD, SHORT, UNREADABLE
from eventlake.sources.landing import filter_data_files
from eventlake.storage.scratch import checkpoint, work_folder


@dataclass(frozen=True)
class RejectSplit:
    """Scanned file lines, partitioned on disk by ``kind`` so each view reads only the partitions it needs."""

    lines: DataFrame

    @property
    def good(self) -> DataFrame:
        """The well-formed records, with their columns in the ``fields`` struct."""
        return self.lines.filter(col("kind") == RECORD).select(
            *FILE_KEY, "line_no", "fields"
        )

    @property
    def quarantine(self) -> DataFrame:
        rejected_df = self.lines.filter(col("kind").isin(SHORT, LONG))
        return rejected_df.select(*FILE_KEY, "text", col("kind").alias("reason"))

    @property
    def unreadable_files(self) -> DataFrame:
        return self.lines.filter(col("kind") == UNREADABLE).select(*FILE_KEY)

    @property
    def per_file(self) -> DataFrame:
        kind = col("kind")
        return self.lines.groupBy(*FILE_KEY).agg(
            bool_or(kind == HEADER).alias("readable"),
            F.max(array_size("header")).alias("header_fields"),
            count_if(kind == RECORD).alias("good_records"),
            count_if(kind == SHORT).alias("short_records"),
            count_if(kind == LONG).alias("long_records"),
        )


def split_rejects(
    files_df: DataFrame, location: str, columns: Sequence[str] = ()
) -> RejectSplit:
    """Write valid records, rejected records and unreadable file entries to a new folder in a single pass.

    Valid records contain the given ``columns``, plus a map of all remaining columns.
    """
    lines_df = gzip_csv.scan_files(files_df, columns)
    lines_df.write.partitionBy("kind").parquet(location)
    return RejectSplit(
        files_df.sparkSession.read.schema(lines_df.schema).parquet(location)
    )


def column_coverage(files_df: DataFrame) -> DataFrame:
    """Count the files and the filled, empty and absent values per source and column, matching columns by name."""
    file_stats_df = checkpoint(gzip_csv.count_populated_values(files_df))
    source_totals_df = file_stats_df.groupBy("source_name").agg(
        F.sum("records").alias("all_records")
    )
    column_stats_df = (
        file_stats_df.select(
            "source_name", "records", inline(arrays_zip("header", "filled"))
        )
        .groupBy("source_name", col("header").alias("column_name"))
        .agg(count("*").alias("files"), *sum_columns("filled", "records"))
    )
    missing_counts = {
        "empty": col("records") - col("filled"),
        "absent": col("all_records") - col("records"),
    }
    return (
        column_stats_df.join(source_totals_df, "source_name")
        .withColumns(missing_counts)
        .drop("records", "all_records")
    )


def compare_with_manifest(landed_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Reconcile landed files (``source_name, file_name, bytes``) with the manifest, assigning each a ``status``."""
    manifest_counts_df = manifest_df.groupBy(*FILE_KEY).agg(
        count("*").alias("manifest_rows"),
        count_if("downloaded").alias("marked_rows"),
        count_if(col("size_bytes") > 0).alias("sized_rows"),
    )
    expected_sizes_df = (
        manifest_df.filter(col("size_bytes") > 0)
        .select(
            *FILE_KEY, col("size_bytes").alias("bytes"), lit(True).alias("size_agrees")
        )
        .distinct()
    )
    status = (
        when(col("file_name").endswith(PARTIAL_SUFFIX), "leftover")
        .when(col("manifest_rows").isNull(), "untracked")
        .when(col("marked_rows") == 0, "unmarked")
        .when((col("sized_rows") > 0) & col("size_agrees").isNull(), "size_differs")
        .otherwise("ok")
    )
    return (
        landed_df.join(manifest_counts_df.hint("merge"), [*FILE_KEY], "left")
        .join(expected_sizes_df.hint("merge"), [*FILE_KEY, "bytes"], "left")
        .select(
            *FILE_KEY,
            "bytes",
            zeroifnull("manifest_rows").alias("manifest_rows"),
            status.alias("status"),
        )
    )


def find_load_gaps(
    manifest_df: DataFrame, base_dfs: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Return files marked as downloaded that have no loaded rows, and loaded files not marked as downloaded."""
    row_count_dfs = [
        base_df.groupBy(
            lit(dataset.name).alias("source_name"),
            col("source_file").alias("file_name"),
        ).count()
        for dataset, base_df in base_dfs.items()
    ]
    tracked_df = (
        manifest_df.filter(
            col("source_name").isin([dataset.name for dataset in base_dfs])
        )
        .filter(col("file_name").isNotNull())
        .groupBy(*FILE_KEY)
        .agg((count_if("downloaded") > 0).alias("marked"))
    )
    is_downloaded = col("marked")
    has_rows = col("count").isNotNull()
    problem = (
        when(is_downloaded & ~has_rows, "no_rows")
        .when(is_downloaded.isNull(), "untracked")
        .when(~is_downloaded & has_rows, "unmarked")
    )
    return (
        tracked_df.join(
            reduce(DataFrame.unionByName, row_count_dfs), [*FILE_KEY], "full"
        )
        .select(
            *FILE_KEY,
            problem.alias("problem"),
            zeroifnull("count").alias("loaded_rows"),
        )
        .filter(col("problem").isNotNull())
    )


def csv_reject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed records that a load silently drops, and count them per landed file."""
    files_df = filter_data_files(read_table(spark, data_dir, "landed_files"))
    return split_rejects(files_df, work_folder(spark, "split")).per_file


def csv_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across landed files as the number of files and records that have each column."""
    return column_coverage(
        filter_data_files(read_table(spark, data_dir, "landed_files"))
    )


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landed files for partial downloads, untracked files and size mismatches."""
    landed_df = read_table(spark, data_dir, "landed_files")
    file_sizes_df = landed_df.select(
        *FILE_KEY, length("body").cast("bigint").alias("bytes")
    )
    return compare_with_manifest(file_sizes_df, read_table(spark, data_dir, TABLE))


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose manifest status is inconsistent with the rows loaded into the base tables."""
    base_dfs = {
        dataset: read_raw(spark, data_dir, dataset) for dataset in DATASETS.values()
    }
    return find_load_gaps(read_table(spark, data_dir, TABLE), base_dfs)
