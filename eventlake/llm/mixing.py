"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size, both in words. Each document is included
``floor(rate)`` times, plus once more if its hash falls below the fractional part of the rate.
Documents are never shuffled by source: only their sizes are, after map-side aggregation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from eventlake.llm.corpus import join_results, read_corpus, uniform, word_count
from eventlake.operators.running import running_total
from eventlake.storage.scratch import interim_tables, materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Mix settings shared by the named query and the corpus pipeline.
DEFAULT_MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_repeats": 2}


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 4,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``budget`` times the total word count is allocated to sources by weight. ``weights`` is either a mapping
    from source to weight (0 if missing) or a sequence assigned round-robin to sources in code point order,
    nulls last. Targets are capped at ``max_repeats`` times the source size, and the excess is redistributed
    by weight to any sources still below their cap.

    Null is treated as a separate source. Null and empty texts have size 0, and a source without words gets
    no copies. Texts are never truncated. Sampling depends only on id, text and seed, so it is deterministic
    and ids may be null. Duplicate rows are each counted and get the same number of copies. Empty input
    produces empty output. Existing columns are preserved unless they share a name with an output column.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_repeats) < 0:
        raise ValueError(
            "Weights must be given, and neither they, the budget nor the repeats may be negative"
        )
    docs = docs.withColumn("size", word_count(col("text")))

    with interim_tables(docs.sparkSession) as interim:
        sources = interim(
            docs.groupBy(col("source").alias("source")).agg(
                F.sum("size").alias("source_size")
            )
        )
        targets = materialize(
            _allocate_budget(
                interim(_assign_weights(sources, weights)), budget, max_repeats
            )
        )

    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    has_extra_copy = uniform("doc_id", "text", lit(seed)) < rate - floor(rate)
    with_targets = join_results(
        docs, {"source": col("source")}, targets, table_rows=targets.count()
    )
    return with_targets.withColumn(
        "copies", floor(rate) + has_extra_copy.cast("bigint")
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row of ``plan_mix`` ``copies`` times, adding a zero-based ``copy`` index."""
    plan = plan_mix(docs, weights, **options)
    return plan.withColumn(
        "copy", explode(when(col("copies") > 0, sequence(lit(0), col("copies") - 1)))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default mix."""
    plan = plan_mix(read_corpus(spark, data_dir), **DEFAULT_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    with_sort_key = sources.withColumns(
        {"order": struct(isnull("source"), "source"), "one": lit(1)}
    )
    round_robin_weight = get(
        lit([float(weight) for weight in weights]),
        (col("before") % len(weights)).cast("int"),
    )
    return running_total(with_sort_key, [], "order", "one").select(
        "source", "source_size", round_robin_weight.alias("weight")
    )


def _allocate_budget(
    sources: DataFrame, budget: float, max_repeats: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until no more sources reach their cap."""
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        (next_level,) = sources.select(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level is None or next_level <= level:
            return sources.select(
                "source",
                "source_size",
                least(cap, col("weight") * level).alias("target"),
            )
        level = next_level
