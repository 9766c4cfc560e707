"""Skew-tolerant joins between a large DataFrame and a lookup table that also grows with the data.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
shuffle and no downstream step relies on the join's partitioning. The usual "aggregate by key, join
back, group again" meets neither condition: Spark reuses the partitioning, and the hot key stays in
one task. Adding a hash of the keys to the join condition forces a dedicated shuffle, which Spark is
free to split, and makes sorting cheap.

The lookup table is broadcast only if the caller supplies its row count. Spark's own estimate scales
the compressed source size by the fraction of columns used, so it can underestimate millions of ids
as a few megabytes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    equal_null,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from eventlake.tasks import repartition_without_coalescing

BROADCAST_ROWS = 500_000
PAIRS_PER_SALT = 20_000


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    table_rows: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys``. Each join key must have the same type on both sides.

    Set ``bounded`` for a table that does not grow with the data, such as a calendar, to use Spark's size estimate.
    """
    left_types = dict(rows.dtypes)
    right_types = dict(lookup_df.dtypes)
    if any(left_types[key] != right_types[key] for key in keys):
        raise TypeError(
            f"The keys {list(keys)} differ in type, so their hashes would never match"
        )

    key_aliases = {key: f"_table_{key}" for key in keys}
    join_conditions = [xxhash64(*key_aliases) == xxhash64(*key_aliases.values())]
    for key, alias in key_aliases.items():
        join_conditions.append(
            equal_null(key, alias) if nulls_match else col(key) == col(alias)
        )
    should_broadcast = table_rows is not None and table_rows <= BROADCAST_ROWS
    if not bounded:
        lookup_df = lookup_df.hint("broadcast" if should_broadcast else "merge")
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    pairs_per_salt: int = PAIRS_PER_SALT,
) -> DataFrame:
    """Inner join with salting, for keys with any number of rows and up to thousands of matches per row.

    AQE detects skew from a join's input size and cannot detect this fan-out. Each key therefore gets a
    salt count proportional to its output row count, and its lookup rows are replicated for every salt.
    Both sides are read twice.
    """
    tagged_keys_df = rows.select(key, lit(True).alias("left")).union(
        lookup_df.select(key, lit(False))
    )
    pair_count = count_if("left") * count_if(~col("left"))
    salt_counts_df = (
        tagged_keys_df.groupBy(key)
        .agg(ceil(pair_count / pairs_per_salt).alias("_salt"))
        .filter(col("_salt") > 0)
    )
    salted_df = lookup(rows, salt_counts_df, [key], "inner").withColumn(
        "_salt", pmod(xxhash64(*rows.columns), "_salt")
    )
    exploded_salts = explode(sequence(lit(0), col("_salt") - 1))
    replicated_df = lookup(lookup_df, salt_counts_df, [key], "inner").withColumn(
        "_salt", exploded_salts
    )
    joined_df = repartition_without_coalescing(salted_df, key, "_salt").join(
        repartition_without_coalescing(replicated_df, key, "_salt").hint("merge"),
        [key, "_salt"],
    )
    return joined_df.drop("_salt")


def semi_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], **options
) -> DataFrame:
    """Return the rows whose keys exist in ``lookup_df``."""
    return lookup(rows, lookup_df.select(*keys), keys, "left_semi", **options)


def anti_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], **options
) -> DataFrame:
    """Return the rows whose keys do not exist in ``lookup_df``."""
    return lookup(rows, lookup_df.select(*keys), keys, "left_anti", **options)
