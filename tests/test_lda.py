"""Tests that batched LDA inference matches Spark ML's per-document implementation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from eventlake.ml import lda
from eventlake.storage.scratch import checkpoint

WIDTH = 600


# With a single document, some passes sample an empty mini-batch.
@pytest.mark.parametrize(("count", "seed"), [(400, 1), (1, -7)])
def test_topics_and_distributions_match_spark_lda(spark, settings, count, seed):
    # Use small Arrow batches so that repeated samples of a document are split across batches.
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = np.random.default_rng(0)
    lengths = [WIDTH, *rng.integers(1, 40, count - 1)]
    vectors = [
        Vectors.sparse(
            WIDTH, np.sort(rng.choice(WIDTH, n, replace=False)), rng.random(n)
        )
        for n in lengths
    ]
    features_df = spark.createDataFrame(list(enumerate(vectors)), ["id", "features"])
    features_df = checkpoint(
        features_df.repartition(19, "id").sortWithinPartitions("id")
    )
    spark_model = LDA(
        k=4,
        seed=seed,
        maxIter=6,
        subsamplingRate=1.0,
        learningOffset=0.001,
        learningDecay=0.05,
        docConcentration=[0.5],
        optimizeDocConcentration=False,
        topicConcentration=0.01,
    ).fit(features_df)

    estimator = lda.Lda(
        topics=4,
        width=WIDTH,
        seed=seed,
        passes=6,
        learning_offset=0.001,
        learning_decay=0.05,
        doc_concentration=0.5,
        topic_concentration=0.01,
    )
    documents = lda.materialize_documents(features_df)
    model = estimator.fit(documents)
    np.testing.assert_allclose(
        model.T, spark_model.topicsMatrix().toArray(), rtol=1e-10
    )
    np.testing.assert_allclose(
        [
            row.shares
            for row in estimator.shares(documents, model, "id").orderBy("id").collect()
        ],
        [
            row.topicDistribution
            for row in spark_model.transform(features_df).orderBy("id").collect()
        ],
        rtol=1e-10,
    )


def test_blocks_contain_each_word_once_and_isolate_long_documents():
    lengths = [3] * 9000 + [lda.WORDS_PER_BLOCK + 1] + [1, 2] * 50
    batch = pa.record_batch(
        {
            "indices": [list(range(n)) for n in lengths],
            "values": [[1.0] * n for n in lengths],
        }
    )
    blocks = list(lda._iter_padded_blocks(batch))
    word_counts = [
        (row_index, total)
        for row_indices, _, weights in blocks
        for row_index, total in zip(row_indices, weights.sum(axis=1))
    ]
    assert sorted(word_counts) == list(enumerate(lengths))
    assert [features.shape[1] for _, features, _ in blocks] == [
        lda.WORDS_PER_BLOCK + 1,
        3,
        3,
    ]
    assert all(
        len(row_indices) == 1 or features.size <= lda.WORDS_PER_BLOCK
        for row_indices, features, _ in blocks
    )
