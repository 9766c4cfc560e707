"""Data quality tests declared by datasets: not-null constraints, required columns and minimum row counts.

Each test returns a report with a ``passed`` column; ``raise_on_failure`` turns failures into an exception.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
)

from eventlake.datasets import DATASETS, DETAILS, FATALITIES, RECORD_KEY, Dataset
from eventlake.functions.cleaning import is_blank
from eventlake.models.staging import stage, staged_column
from eventlake.operators.lookup import lookup
from eventlake.sources import gzip_csv
from eventlake.sources.archive import read_raw, read_table
from eventlake.sources.landing import filter_data_files
from eventlake.storage.scratch import checkpoint, work_folder
from eventlake.storage.store import Store


class ExpectationsFailed(RuntimeError):
    """Raised when one or more tests fail. ``failed`` holds their report rows."""

    def __init__(self, failed: list[dict]):
        super().__init__(f"{len(failed)} failed: {failed}")
        self.failed = failed


def raise_on_failure(report_df: DataFrame) -> None:
    """Raise ``ExpectationsFailed`` if any test in the report (one per row) failed."""
    failed = [row.asDict() for row in report_df.filter(~col("passed")).collect()]
    if failed:
        raise ExpectationsFailed(failed)


def not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column in a single pass."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("checked_rows"),
            count_if(isnull(name)).alias("failures"),
        )
        for name in columns
    ]
    report_df = df.agg(array(*column_stats).alias("tests")).select(inline("tests"))
    return report_df.withColumn("passed", col("failures") == 0)


def null_test_failures(base_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per record and failed not-null test, including the raw value."""
    failures = [
        when(
            staged_column(dataset, name).isNull(),
            struct(
                lit(name).alias("column_name"),
                col(dataset.staged_columns[name]).alias("raw_value"),
            ),
        )
        for name in dataset.not_null
    ]
    reason = when(is_blank(col("raw_value")), "blank").otherwise("unreadable")
    return (
        base_df.select(*RECORD_KEY, array(*failures).alias("failures"))
        .select(*RECORD_KEY, inline_outer("failures"))
        .filter(col("column_name").isNotNull())
        .select("column_name", *RECORD_KEY, "raw_value", reason.alias("reason"))
    )


def required_columns(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check each file's header for each required column. The dataset passes if any file has the column."""
    in_header = array_contains("header", col("header_name"))
    name_structs = [
        struct(lit(name).alias("column_name"), lit(name.lower()).alias("header_name"))
        for name in columns
    ]
    required_names = array(*name_structs).cast(
        "array<struct<column_name string, header_name string>>"
    )
    file_results_df = (
        checkpoint(gzip_csv.headers(files_df))
        .select("*", inline(required_names))
        .select("file_name", "column_name", in_header.alias("present"))
    )
    dataset_results_df = file_results_df.groupBy("column_name").agg(
        bool_or("present").alias("dataset_passed")
    )
    return lookup(
        file_results_df, dataset_results_df, ["column_name"], table_rows=len(columns)
    )


def min_rows(base_dfs: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Check that each base table meets its dataset's minimum row count."""
    report_dfs = [
        base_df.agg(
            lit(dataset.name).alias("dataset"),
            count("*").alias("row_count"),
            count_distinct("source_file").alias("files"),
            lit(dataset.min_rows).cast("bigint").alias("min_rows"),
        )
        for dataset, base_df in base_dfs.items()
    ]
    passed = col("row_count") >= col("min_rows")
    return reduce(DataFrame.unionByName, report_dfs).withColumn("passed", passed)


def check_not_null(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that every staged event has an ID, a begin time and a type. If ``strict``, raise on failure."""
    staged_df = stage(read_raw(spark, data_dir, DETAILS), DETAILS, DETAILS.not_null)
    report_df = not_null(staged_df, DETAILS.not_null)
    if strict:
        raise_on_failure(report_df)
    return report_df


def failing_rows(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Store the event records that fail a not-null test for manual review."""
    failures_df = null_test_failures(read_raw(spark, data_dir, DETAILS), DETAILS)
    return Store(spark, location or work_folder(spark, "audit")).replace(
        "failing_rows", failures_df
    )


def expect_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the landed fatality files have the dataset's required columns."""
    files_df = filter_data_files(
        read_table(spark, data_dir, "landed_files"), FATALITIES.name
    )
    return required_columns(files_df, FATALITIES.required_columns)


def expect_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every loaded dataset meets its minimum row count."""
    return min_rows(
        {dataset: read_raw(spark, data_dir, dataset) for dataset in DATASETS.values()}
    )
