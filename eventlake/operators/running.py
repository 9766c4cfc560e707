"""Running totals and exact percentiles within groups of any size.

A window partition runs in a single task. To avoid that bottleneck, each group is split into consecutive
blocks that are summed independently, and the group-level window processes only one total per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, spark_partition_id, when

from eventlake.operators.lookup import lookup
from eventlake.storage.scratch import checkpoint


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_column: str,
    block: Column | None = None,
) -> DataFrame:
    """Add ``before``, the sum of ``value_column`` over the group's preceding rows, and the group's ``total``.

    ``order_by`` must be unique within a group, so aggregate ties first. ``block`` optionally defines
    blocks of known size that increase with ``order_by``, such as the date of a timestamp. By default,
    range partitioning creates balanced blocks, and a checkpoint keeps them stable across both passes.
    """
    if block is None:
        partitioned_df = df.repartitionByRange(*keys, order_by)
        blocks_df = checkpoint(
            partitioned_df.withColumn("_block", spark_partition_id())
        )
    else:
        blocks_df = df.withColumn("_block", block)

    group_window = Window.partitionBy(*keys)
    offsets_df = (
        blocks_df.groupBy(*keys, "_block")
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            *keys,
            "_block",
            (F.sum("_sum").over(group_window.orderBy("_block")) - col("_sum")).alias(
                "_offset"
            ),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    block_prefix_sum = F.sum(value_column).over(
        Window.partitionBy(*keys, "_block").orderBy(order_by)
    ) - col(value_column)
    return (
        lookup(
            blocks_df.withColumn("before", block_prefix_sum),
            offsets_df,
            [*keys, "_block"],
            nulls_match=True,
            bounded=True,
        )
        .withColumn("before", col("before") + col("_offset"))
        .drop("_block", "_offset")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated percentiles of the non-null values, one column per named fraction.

    Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory.
    """
    value_counts_df = (
        df.filter(col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    ranked_df = running_total(value_counts_df, keys, value_column, "count")

    def interpolate_percentile(fraction: float) -> Column:
        position = fraction * (col("total") - 1)
        lower = F.max(when(col("before") <= floor(position), col(value_column)))
        upper = F.max(when(col("before") <= ceil(position), col(value_column)))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked_df.groupBy(*keys).agg(
        *(
            interpolate_percentile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
