"""The staging layer: typed, trimmed columns, with one row per base table row."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.datasets import DETAILS, FATALITIES, LOCATIONS, Dataset
from eventlake.operators.evaluation import isolate_codegen
from eventlake.sources.archive import read_raw


def staged_column(dataset: Dataset, name: str) -> Column:
    """Return the expression that derives a staged column from the dataset's base table."""
    source = dataset.staged_columns[name]
    return dataset.columns[source](col(source)).alias(name)


def stage(
    base: DataFrame,
    dataset: Dataset,
    columns: Iterable[str] | None = None,
    keep: Sequence[str] = ("etl_inserted_at",),
) -> DataFrame:
    """Stage the given columns (all by default) and pass the ``keep`` columns through unchanged."""
    exprs = {
        name: staged_column(dataset, name)
        for name in (dataset.staged_columns if columns is None else columns)
    }
    for name in exprs:
        if (source := dataset.staged_columns[name]) in dataset.typed_columns:
            exprs[name] = isolate_codegen(
                exprs[name], keep if source == dataset.typed_columns[-1] else ()
            ).alias(name)
    return base.select(*exprs.values(), *keep)


def create_staging_view(base: DataFrame, dataset: Dataset) -> DataFrame:
    """Stage a base table and register it as the dataset's temp view, e.g. ``stg_details``."""
    view = stage(base, dataset)
    view.createOrReplaceTempView(dataset.staging_view)
    return view


def stage_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged event records and register them as the ``stg_details`` view."""
    return create_staging_view(read_raw(spark, data_dir, DETAILS), DETAILS)


def stage_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged fatality records and register them as the ``stg_fatalities`` view."""
    return create_staging_view(read_raw(spark, data_dir, FATALITIES), FATALITIES)


def stage_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged track points and register them as the ``stg_locations`` view."""
    return create_staging_view(read_raw(spark, data_dir, LOCATIONS), LOCATIONS)
