"""Profile a base table to help choose column types and tests. Each profile takes a single scan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from eventlake.datasets import DETAILS, Dataset
from eventlake.functions.cleaning import clean_text, is_blank
from eventlake.operators.ranking import most_frequent
from eventlake.operators.totals import reindex_report
from eventlake.sources.archive import read_raw


def profile_columns(base: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute the null count, exact distinct count, length range and mode of each column as trimmed text."""
    value_counts = (
        base.unpivot([], list(dataset.columns), "column_name", "text")
        .groupBy("column_name", clean_text(col("text")).alias("value"))
        .count()
    )
    has_value = col("value").isNotNull()
    profile = value_counts.groupBy("column_name").agg(
        F.sum(when(~has_value, col("count"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(length("value")).alias("min_length"),
        F.max(length("value")).alias("max_length"),
        most_frequent("value", "count").alias("top_value"),
        F.max(when(has_value, col("count"))).alias("top_rows"),
    )
    count_columns = ["nulls", "distinct_values", "top_rows"]
    return reindex_report(profile, "column_name", dataset.columns, count_columns)


def count_cast_losses(base: DataFrame, dataset: Dataset) -> DataFrame:
    """Count blank values and successful and failed staging casts for each numeric and time column."""
    text = col("text")
    columns_by_parser = {}
    for name in dataset.typed_columns:
        columns_by_parser.setdefault(dataset.columns[name], []).append(name)
    outcome = when(is_blank(text), "blank")
    for parser, names in columns_by_parser.items():
        outcome = outcome.when(
            col("column_name").isin(names) & parser(text).isNotNull(), "typed"
        )

    outcome_counts = (
        base.unpivot([], dataset.typed_columns, "column_name", "text")
        .withColumn("fate", outcome.otherwise("lost"))
        .groupBy(
            "column_name", "fate", when(col("fate") == "lost", text).alias("lost_text")
        )
        .count()
    )
    count_exprs = {
        name: when(col("fate") == name, col("count"))
        for name in ("blank", "typed", "lost")
    }
    report = outcome_counts.groupBy("column_name").agg(
        *(F.sum(count).alias(name) for name, count in count_exprs.items()),
        most_frequent("lost_text", "count").alias("top_lost_value"),
        F.max(count_exprs["lost"]).alias("top_lost_rows"),
    )
    return reindex_report(report, "column_name", dataset.typed_columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the loaded event records."""
    return profile_columns(read_raw(spark, data_dir, DETAILS), DETAILS)


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, the event record values that lenient casts silently convert to null."""
    return count_cast_losses(read_raw(spark, data_dir, DETAILS), DETAILS)
