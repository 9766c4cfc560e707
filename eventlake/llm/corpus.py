"""Helpers for reading corpus tables and joining operator results back to their input rows.

Operators work on a narrow projection of their input, keyed by ``id`` and ``tag`` (a hash of the text).
IDs may therefore be null or duplicated, and other input columns never collide with intermediate ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    xxhash64,
)

from eventlake.operators.lookup import lookup
from eventlake.operators.ranking import top_per_group

KEY = ["id", "tag"]
KEY_SCHEMA = "id bigint, tag bigint"

# Characters that delimit words.
WHITESPACE = " \t\n\x0b\x0c\r"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings`` from ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def document_key() -> dict[str, Column]:
    return {"id": col("doc_id").cast("bigint"), "tag": xxhash64("text")}


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``id``, ``tag`` and ``text``, replacing null text with an empty string."""
    key_cols = (expr.alias(name) for name, expr in document_key().items())
    return docs.select(*key_cols, coalesce("text", lit("")).alias("text"))


def join_results(
    df: DataFrame, join_keys: Mapping[str, Column], results: DataFrame, **options
) -> DataFrame:
    """Join the non-key columns of ``results`` (at most one row per key) to ``df``, replacing same-named columns."""
    temp_names = {name: unique_column_name(df, name) for name in join_keys}
    result_cols = [name for name in results.columns if name not in join_keys]
    df = df.withColumns(
        {temp_names[name]: expr for name, expr in join_keys.items()}
    ).drop(*result_cols)
    joined = lookup(
        df,
        results.withColumnsRenamed(temp_names),
        [*temp_names.values()],
        nulls_match=True,
        **options,
    )
    return joined.drop(*temp_names.values())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing same-named columns."""
    name = unique_column_name(df, "result")
    df = df.withColumn(name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def select_one_per_key(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Filter ``docs`` to ``keys_to_keep`` and deduplicate by key, breaking ties on the non-text columns."""
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    tiebreaker = to_json(struct(*(quoted(name) for name in docs.drop("text").columns)))
    keyed = docs.withColumn(
        key_col, struct(*(expr.alias(name) for name, expr in document_key().items()))
    )
    # Rows are already partitioned by key when they reach the join, so the text is shuffled only once.
    deduplicated = top_per_group(keyed, [key_col], [tiebreaker], 1, rank_col)
    return deduplicated.join(
        keys_to_keep.select(struct(*KEY).alias(key_col)).hint("merge"),
        key_col,
        "left_semi",
    ).drop(key_col, rank_col)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while any(existing.endswith(name) for existing in existing_names):
        name += "_"
    return name


def quoted(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE}]+")), lit(0)).cast("bigint")


def uniform(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a deterministic pseudorandom number in ``[0, 1)``."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large array literal, sending the values to Spark in one call. Values must not contain commas."""
    return split(lit(",".join(map(str, values))), ",").try_cast(
        f"array<{element_type}>"
    )
