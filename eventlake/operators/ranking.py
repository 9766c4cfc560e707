"""Per-group deduplication, top-N and mode, reducing the data before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order_by`` and the given columns (default: all).

    Partial aggregation means each task shuffles one row per key, however many duplicates it has.
    The row is packed into a struct, which prevents column pruning, so list the columns you need. In
    return, all branches of a plan that read the result share one scan and one shuffle.
    """
    columns = columns or df.columns
    values = struct(*(name for name in columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        max_by(values, struct(*order_by)).alias("_last")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_last.{name}" for name in columns)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, as long as it is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def most_frequent(value_column: str, count_column: str) -> Column:
    """Return an aggregate for the mode of pre-counted values, ignoring nulls. Ties go to the smallest value."""
    sort_key = when(
        col(value_column).isNotNull(), struct(-col(count_column), value_column)
    )
    return min_by(value_column, sort_key)
