"""Helpers for summing columns and zero-filling missing report rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def widened(rows: DataFrame, name: str) -> DataFrame:
    """Cast a bigint column to decimal so that sums do not overflow; ``narrowed`` casts it back."""
    return rows.withColumn(name, col(name).cast("decimal(19,0)"))


def narrowed(rows: DataFrame, name: str) -> DataFrame:
    """Cast a column back to bigint. Values that overflow become null."""
    return rows.withColumn(name, col(name).try_cast("bigint"))


def literal_rows(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small configuration DataFrame from literals, so reading it needs no Python worker."""
    structs = [struct(*(lit(value) for value in row.values())) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs).cast(f"array<struct<{schema}>>"))
    )


def reindex_report(
    report: DataFrame,
    column: str,
    labels: Iterable[str],
    count_columns: list[str] | None = None,
) -> DataFrame:
    """Return one report row per label, filling nulls in ``count_columns`` (default: all numeric) with 0."""
    labels_df = literal_rows(
        report.sparkSession, ({column: label} for label in labels), f"{column} string"
    )
    return labels_df.join(report, column, "left").fillna(0, count_columns)
