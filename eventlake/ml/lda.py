"""Latent Dirichlet allocation using variational Bayes, with one Spark aggregation per pass.

Given the same settings, seed and partitioning, this finds the same topics as ``pyspark.ml.clustering.LDA``
with ``subsamplingRate=1``. Spark infers one document at a time; here each task vectorizes inference over many,
which is several times faster. Only the topic-by-feature matrix is collected to the driver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    unwrap_udt,
)

from eventlake.storage.scratch import checkpoint
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

WORDS_PER_BLOCK = 1 << 14
CONVERGENCE_TOLERANCE = 1e-3

# Spark's fitted models always use this seed for inference, regardless of the training seed.
_SHARES_SEED = 1421925485
_DIGAMMA_SERIES = (
    3617 / 8160,
    -1 / 12,
    691 / 32760,
    -1 / 132,
    1 / 240,
    -1 / 252,
    1 / 120,
    -1 / 12,
    0,
)


def materialize_documents(df: DataFrame) -> DataFrame:
    """Checkpoint documents in the format ``Lda`` expects. ``features`` must hold non-empty sparse vectors."""
    vector = unwrap_udt("features")
    id_columns = {
        "part": spark_partition_id(),
        "document": monotonically_increasing_id(),
    }
    vector_columns = {"indices": vector["indices"], "values": vector["values"]}
    return checkpoint(df.withColumns(id_columns | vector_columns).drop("features"))


@dataclass(frozen=True)
class Lda:
    """LDA estimator for ``topics`` topics over ``width`` features. Other parameters are as in Spark's LDA."""

    topics: int
    width: int
    seed: int
    passes: int
    learning_offset: float
    learning_decay: float
    doc_concentration: float
    topic_concentration: float

    def fit(self, documents: DataFrame) -> np.ndarray:
        """Fit the model and return its weight matrix, with one row per topic and one column per feature."""
        spark = documents.sparkSession
        num_partitions = documents.rdd.getNumPartitions()
        next_seed = getattr(spark._jvm, "java.util.Random")(self.seed).nextLong
        model = _draw_initial_values(
            spark, [next_seed()], self.topics * self.width
        ).reshape(self.topics, self.width)
        num_updates = 0
        for _ in range(self.passes):
            # Each pass samples with replacement; the sample is roughly the size of the corpus.
            sample = documents.sample(True, 1.0, next_seed())
            if sample.first() is None:
                continue
            base_seed = next_seed()
            counts = self._word_counts(
                sample,
                model,
                _draw_initial_values(
                    spark, range(base_seed, base_seed + num_partitions), self.topics
                ),
            )
            num_updates += 1
            learning_rate = (self.learning_offset + num_updates) ** -self.learning_decay
            model = (1 - learning_rate) * model + learning_rate * (
                counts + self.topic_concentration
            )
        return model

    def shares(
        self, documents: DataFrame, model: np.ndarray, *columns: str
    ) -> DataFrame:
        """Infer each document's topic distribution and return it as ``shares`` alongside the given columns."""
        exp_elog_beta = _geometric_mean(model).T.copy()
        prior = self.doc_concentration
        initial_mixture = _draw_initial_values(
            documents.sparkSession, [_SHARES_SEED], self.topics
        )

        def infer_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                mixtures = initial_mixture.repeat(len(batch), axis=0)
                for row_indices, features, counts in _iter_padded_blocks(batch):
                    mixtures[row_indices] = _infer_topic_mixtures(
                        exp_elog_beta[features], counts, mixtures[row_indices], prior
                    )
                mixtures /= mixtures.sum(axis=1, keepdims=True)
                shares = pa.FixedSizeListArray.from_arrays(
                    mixtures.ravel(), initial_mixture.size
                ).cast(pa.list_(pa.float64()))
                yield batch.append_column("shares", shares).select([*columns, "shares"])

        schema = documents.select(
            *columns, lit(None).cast("array<double>").alias("shares")
        ).schema
        return _limit_partitions_to_cores(
            documents.select(*columns, "indices", "values")
        ).mapInArrow(infer_shares, schema)

    def _word_counts(
        self, documents: DataFrame, model: np.ndarray, initial_mixtures: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each feature per topic across the documents (the E-step)."""
        exp_elog_beta = _geometric_mean(model).T.copy()
        prior = self.doc_concentration

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(exp_elog_beta.T.shape)
            for batch in batches:
                _, first_indices, sample_counts = np.unique(
                    batch["document"].to_numpy(), return_index=True, return_counts=True
                )
                unique_documents = batch.take(first_indices)
                mixtures = initial_mixtures[unique_documents["part"].to_numpy()]
                for row_indices, features, counts in _iter_padded_blocks(
                    unique_documents
                ):
                    word_weights = exp_elog_beta[features]
                    exp_elog_theta = _geometric_mean(
                        _infer_topic_mixtures(
                            word_weights, counts, mixtures[row_indices], prior
                        )
                    )
                    normalized_counts = (
                        _normalize_word_counts(word_weights, counts, exp_elog_theta)
                        * sample_counts[row_indices, None]
                    )
                    for topic_totals, topic_weights in zip(totals, exp_elog_theta.T):
                        topic_totals += np.bincount(
                            features.ravel(),
                            (normalized_counts * topic_weights[:, None]).ravel(),
                            len(topic_totals),
                        )
            cells = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": cells, "amount": (totals * exp_elog_beta.T).ravel()[cells]}
            )

        coalesced = _limit_partitions_to_cores(
            documents.select("part", "document", "indices", "values")
        )
        partial_counts = coalesced.mapInArrow(
            compute_partial_counts, "cell bigint, amount double"
        )
        total_counts = (
            partial_counts.groupBy("cell")
            .agg(F.sum("amount").alias("amount"))
            .toArrow()
        )
        return np.bincount(
            total_counts["cell"].to_numpy(),
            total_counts["amount"].to_numpy(),
            model.size,
        ).reshape(model.shape)


def _limit_partitions_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to the default parallelism, because every task has to load the whole model."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _draw_initial_values(
    spark: SparkSession, seeds: Iterable[int], count: int
) -> np.ndarray:
    """Draw one row of random initial values per seed. Sampling runs in the JVM to match Spark's LDA."""
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")()
    generator = getattr(
        spark._jvm, "org.apache.commons.math3.random.RandomDataGenerator"
    )(rng)
    basis = getattr(spark._jvm, "breeze.stats.distributions.RandBasis")(rng)
    gamma = getattr(spark._jvm, "breeze.stats.distributions.Gamma")(100.0, 0.01, basis)
    samples = []
    for seed in seeds:
        generator.reSeed(seed)
        samples.append(gamma.sample(count).mkString(" ").split())
    return np.array(samples, dtype=float)


def _iter_padded_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices and zero-padded features and counts for each block of similar-length documents."""
    lengths = batch["indices"].value_lengths().to_numpy()
    features, counts = (
        batch[name].flatten().to_numpy() for name in ("indices", "values")
    )
    offsets = lengths.cumsum() - lengths
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        positions = np.arange(lengths[remaining[0]])
        row_indices, remaining = np.split(
            remaining, [max(1, WORDS_PER_BLOCK // len(positions))]
        )
        mask = positions < lengths[row_indices, None]
        flat_indices = offsets[row_indices, None] + positions * mask
        yield row_indices, features[flat_indices] * mask, counts[flat_indices] * mask


def _infer_topic_mixtures(
    word_weights: np.ndarray, counts: np.ndarray, mixtures: np.ndarray, prior: float
) -> np.ndarray:
    """Update each document's topic mixture until it converges, independently of the other documents."""
    result = np.empty_like(mixtures)
    active_rows = np.arange(len(mixtures))
    while len(active_rows):
        exp_elog_theta = _geometric_mean(mixtures)
        updated = (
            exp_elog_theta
            * (
                _normalize_word_counts(word_weights, counts, exp_elog_theta)[:, None]
                @ word_weights
            )[:, 0]
            + prior
        )
        active = np.abs(updated - mixtures).mean(axis=1) > CONVERGENCE_TOLERANCE
        result[active_rows] = mixtures = updated
        if not active.all():
            active_rows = active_rows[active]
            word_weights = word_weights[active]
            counts = counts[active]
            mixtures = mixtures[active]
    return result


def _normalize_word_counts(
    word_weights: np.ndarray, counts: np.ndarray, exp_elog_theta: np.ndarray
) -> np.ndarray:
    """Divide each word's count by its likelihood under the document's topic mixture."""
    return counts / ((word_weights @ exp_elog_theta[:, :, None])[:, :, 0] + 1e-100)


def _geometric_mean(concentrations: np.ndarray) -> np.ndarray:
    """Compute exp(E[log X]) for each component of a Dirichlet distribution, with one distribution per row."""
    return np.exp(
        _digamma(concentrations) - _digamma(concentrations.sum(axis=1, keepdims=True))
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for x > 0: the asymptotic series at x + 6, minus (1/x + ... + 1/(x + 5)) summed in pairs."""
    shifted, pair_product = x + 6, x * (x + 5)
    reciprocal_sum = (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )
    # Spark's digamma underestimates by up to 3e-9. Reproduce that error, or weights would differ in the ninth digit.
    inverse_square = 1 / np.maximum(x, 49 + x - np.floor(x)) ** 2
    spark_error = inverse_square**2 * (1 / 60 - inverse_square / 126)
    return (
        np.log(shifted)
        - 0.5 / shifted
        + np.polyval(_DIGAMMA_SERIES, 1 / shifted**2)
        - reciprocal_sum
        - spark_error
    )
