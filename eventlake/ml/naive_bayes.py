"""Multinomial naive Bayes that keeps its counts in DataFrames to scale to any number of labels and terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    min_by,
    size,
    struct,
)

from eventlake.operators.lookup import lookup
from eventlake.operators.ranking import most_frequent
from eventlake.storage.scratch import checkpoint_and_measure

# Kept small so that a label-specific term outweighs the advantage larger classes get from common terms.
SMOOTHING = 0.01


def predict_labels(training: DataFrame, unlabeled: DataFrame, key: str) -> DataFrame:
    """Train on ``label`` and ``terms``, then add a predicted ``label`` to rows with a unique key and ``terms``.

    Each row is scored against the labels that co-occur with any of its terms, falling back to the most frequent
    label if there are none. Ties go to the smallest label. If the training set is empty, all labels are null.
    """
    counts, count_metrics = checkpoint_and_measure(
        training.select("label", explode("terms").alias("term"))
        .groupBy("term", "label")
        .count(),
        rows=count("*"),
    )
    labels, label_metrics = checkpoint_and_measure(
        training.groupBy("label").agg(
            count("*").alias("examples"), F.sum(size("terms")).alias("occurrences")
        ),
        rows=count("*"),
        commonest=most_frequent("label", "examples"),
    )
    vocabulary, vocab_metrics = checkpoint_and_measure(
        counts.select("term").distinct(), rows=count("*")
    )

    # Score each in-vocabulary term as unseen for the label, then subtract a credit if the pair occurred in training.
    terms = unlabeled.select(key, explode("terms").alias("term"))
    in_vocab_counts = (
        lookup(
            terms, vocabulary, ["term"], "left_semi", table_rows=vocab_metrics["rows"]
        )
        .groupBy(key)
        .count()
    )
    credits = counts.select(
        "term", "label", _fixed_point_log(1 + col("count") / SMOOTHING).alias("credit")
    )
    credits = lookup(
        terms, credits, ["term"], "inner", table_rows=count_metrics["rows"]
    )
    candidates = lookup(
        credits.groupBy(key, "label").agg(F.sum("credit").alias("credit")),
        in_vocab_counts,
        [key],
    )
    unseen_term_cost = _fixed_point_log(
        col("occurrences") / SMOOTHING + vocab_metrics["rows"]
    )
    neg_log_posterior = (
        col("count") * unseen_term_cost
        - col("credit")
        - _fixed_point_log(col("examples"))
    )
    predictions = (
        lookup(candidates, labels, ["label"], table_rows=label_metrics["rows"])
        .groupBy(key)
        .agg(min_by("label", struct(neg_log_posterior, "label")).alias("label"))
    )
    return lookup(unlabeled, predictions, [key]).withColumn(
        "label", coalesce("label", lit(label_metrics["commonest"]))
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the log in integer millionths, so sums are order-independent and identical rows get the same label."""
    return F.round(log(value) * 1e6).cast("bigint")
