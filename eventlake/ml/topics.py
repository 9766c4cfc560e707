"""Topic modelling of episode narratives, with topic weights by state and decade."""

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, StopWordsRemover
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    size,
    split,
    xxhash64,
)

from eventlake.functions.timestamps import decade_of
from eventlake.ml.features import feature_of, with_features, words
from eventlake.ml.lda import Lda, materialize_documents
from eventlake.models.events import read_events
from eventlake.operators.evaluation import evaluated_once
from eventlake.operators.ranking import most_frequent
from eventlake.operators.totals import literal_rows
from eventlake.storage.scratch import checkpoint
from eventlake.tasks import repartition_without_coalescing

WORD_FEATURES = 1 << 13
TERMS_PER_TOPIC = 5
PASSES = 20
RARE_WORD_SHARE = 0.01

_NARRATIVE_KEY = ("episode_id", "state", "decade", "digest")
_SCHEMA = "state string, decade int, topic int, terms string, narratives bigint, weight double, lift double"


def compute_topic_weights(
    events: DataFrame, topics: int = 16, seed: int = 1
) -> DataFrame:
    """Fit an LDA model to the distinct episode narratives and return one row per state, decade and topic.

    ``terms`` holds the topic's top words. ``weight`` is its mean share of the ``narratives`` in that state and
    decade, and ``lift`` is that weight divided by its overall weight. Null states and decades form their own groups.
    """
    # Inference is expensive relative to its input size, so repartition to use every core.
    # Sort within partitions so that the same data always produces the same topics.
    narratives = checkpoint(
        repartition_without_coalescing(
            _tokenize_narratives(events), *_NARRATIVE_KEY
        ).sortWithinPartitions(*_NARRATIVE_KEY)
    )
    if narratives.isEmpty():
        return literal_rows(events.sparkSession, [], _SCHEMA)

    # Down-weight very common words (report boilerplate) and very rare ones (mostly names).
    hashed = with_features(narratives, WORD_FEATURES).withColumnRenamed(
        "features", "present"
    )
    doc_frequency = hashed.select(Summarizer.mean(col("present"))).first()[0].toArray()
    term_weights = (
        (1.01 - doc_frequency) ** 4 * doc_frequency / (doc_frequency + RARE_WORD_SHARE)
    )
    scaler = ElementwiseProduct(
        scalingVec=term_weights / term_weights.max(),
        inputCol="present",
        outputCol="features",
    )
    documents = materialize_documents(
        scaler.transform(hashed).select("state", "decade", "features")
    )
    lda = Lda(
        topics=topics,
        width=WORD_FEATURES,
        seed=seed,
        passes=PASSES,
        # Every pass uses the full corpus, so each update can almost entirely replace the previous estimate.
        learning_offset=0.001,
        learning_decay=0.05,
        doc_concentration=0.5,
        # Most hash buckets are empty. With a larger prior they would collapse the model into a single topic,
        # and with a smaller one the weights of rare words would underflow.
        topic_concentration=0.01,
    )
    model = lda.fit(documents)
    labels = lit(_label_topics(model, narratives))

    weights = checkpoint(
        lda.shares(documents, model, "state", "decade")
        .select("state", "decade", posexplode("shares").alias("topic", "share"))
        .groupBy("state", "decade", "topic")
        .agg(count("*").alias("narratives"), avg("share").alias("weight"))
    )
    overall_weight = (
        F.sum(col("weight") * col("narratives")) / F.sum("narratives")
    ).alias("usual")
    return weights.join(weights.groupBy("topic").agg(overall_weight), "topic").select(
        "state",
        "decade",
        "topic",
        labels[col("topic")].alias("terms"),
        "narratives",
        "weight",
        (col("weight") / col("usual")).alias("lift"),
    )


def narrative_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic weights of the episode narratives by state and decade."""
    return compute_topic_weights(
        read_events(
            spark, data_dir, "episode_id", "state", "begin_at", "episode_narrative"
        )
    )


def _tokenize_narratives(events: DataFrame) -> DataFrame:
    """Deduplicate narratives across an episode's events and tokenize them, removing stop words and the state name."""
    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    excluded_words = concat(stop_words, words(coalesce("state", lit(""))))
    text = col("episode_narrative")
    return (
        events.select(
            "episode_id", "state", decade_of(col("begin_at")).alias("decade"), text
        )
        .filter(text.isNotNull())
        .distinct()
        .withColumns(
            {
                "digest": xxhash64(text),
                "terms": array_except(words(text), excluded_words),
            }
        )
        .select(*_NARRATIVE_KEY, "terms")
        .transform(evaluated_once)
        .filter(size("terms") > 0)
    )


def _label_topics(model: np.ndarray, narratives: DataFrame) -> list[str]:
    """Label each topic with the most frequent word for each of its top hashed features."""
    likelihoods = model / model.sum(axis=1, keepdims=True)
    top_features = np.argsort(-likelihoods, kind="stable")[:, :TERMS_PER_TOPIC].tolist()
    terms = narratives.select(explode("terms").alias("term"))
    terms = terms.withColumn("feature", feature_of(col("term"), WORD_FEATURES))
    counts = (
        terms.filter(col("feature").isin(sum(top_features, [])))
        .groupBy("feature", "term")
        .count()
    )
    term_by_feature = dict(
        counts.groupBy("feature").agg(most_frequent("term", "count")).collect()
    )
    return [
        " ".join(
            term_by_feature[feature]
            for feature in features
            if feature in term_by_feature
        )
        for features in top_features
    ]
