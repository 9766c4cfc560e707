"""Language identification: predict the language whose character model gives the lowest cross-entropy.

Only letters are scored, after lowercasing. A text is rejected if its cross-entropy under the best model
exceeds that model's baseline by more than a threshold. The threshold is calibrated on held-out labelled
texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    coalesce,
    col,
    crc32,
    get,
    lit,
    xxhash64,
)

from eventlake.llm.arrays import slice_by_size
from eventlake.llm.corpus import read_corpus, uniform, with_struct_fields
from eventlake.llm.kneser_ney import CharModels, compute_cross_entropies, fit_models
from eventlake.operators.ranking import top_per_group
from eventlake.storage.scratch import interim_tables
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
# Every Nth sampled text is held out from training to calibrate the rejection threshold.
CALIBRATE_EVERY = 5
# Text length at which sampling noise affects the cross-entropy about as much as the topic does.
NOISE_SCALE_CHARS = 100


class Calibration(NamedTuple):
    """Each model's baseline cross-entropy on its own language (``usual``), and two tolerances above that baseline.

    ``noise`` covers nearly all texts in known languages. ``margin`` is half the excess cross-entropy of an
    unknown language, so a small calibration set does not make the threshold too strict and most bilingual
    texts are accepted.
    """

    usual: np.ndarray
    noise: float = 0.0
    margin: float = 0.0


class Identifier(NamedTuple):
    languages: list[str]
    models: CharModels | None = None
    calibration: Calibration | None = None


def fit_identifier(
    docs: DataFrame,
    texts_per_language: int = 2000,
    order: int = 4,
    false_rejection_rate: float = 0.001,
    max_entries: int = 20_000_000,
) -> Identifier:
    """Train on ``text`` and ``lang``, sampling up to ``texts_per_language`` distinct, untruncated texts per language.

    Rows with a null ``lang`` or no letters are ignored. Sampling is based on a hash of the text, so it is
    deterministic. The models are sent to every task, and an error is raised if they would exceed
    ``max_entries`` n-grams. In-distribution texts are rejected at a rate of at most roughly
    ``false_rejection_rate``.
    """
    labelled = docs.filter(col("lang").isNotNull() & _has_letter(col("text"))).select(
        "lang", "text"
    )
    sizes = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has over {MAX_LANGUAGES} values")
    if not sizes:
        return Identifier([])

    # Sample slightly more than needed during the scan, to avoid shuffling all rows of a large language.
    languages, rates = zip(
        *(
            (language, 1.25 * texts_per_language / size)
            for language, size in sorted(sizes)
        )
    )
    language = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    candidates = labelled.filter(uniform("text") < get(lit(list(rates)), language))
    candidates = candidates.select(
        language.alias("language"), col("text").alias("text")
    ).distinct()
    with interim_tables(docs.sparkSession) as interim:
        sample = interim(
            top_per_group(
                candidates, ["language"], [xxhash64("text")], texts_per_language
            )
        )
        is_held_out = col("position") % CALIBRATE_EVERY == 0
        models = fit_models(
            sample.filter(~is_held_out), len(languages), order, max_entries
        )
        return Identifier(
            list(languages),
            models,
            _calibrate(sample.filter(is_held_out), models, false_rejection_rate),
        )


def identify_languages(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """Add the most likely language as ``lang_pred``, with its ``cross_entropy``, a ``score`` and a ``rejected`` flag.

    Only ``text`` is read; it is processed in blocks and never truncated. The score, from 0 to 1, measures
    confidence relative to the other languages. Ties go to the first language in code point order. Rejected
    texts still get a prediction. Texts that are null or have no letters are labelled "und", scored 0 and
    rejected. An identifier fitted on no data labels every text "und" but rejects no additional texts.

    Duplicate rows get the same result, and empty input gives empty output. Existing columns are preserved
    unless an added column has the same name.
    """
    return with_struct_fields(docs, _prediction_column(identifier))


def drop_rejected(docs: DataFrame, identifier: Identifier) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, unchanged."""
    return docs.filter(~_prediction_column(identifier).rejected)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding one fold in five (``held_out``) from training."""
    fold = crc32(col("doc_id").cast("string")) % 5
    docs = read_corpus(spark, data_dir).withColumn(
        "held_out", coalesce(fold == 0, lit(True))
    )
    predictions = identify_languages(
        docs, fit_identifier(docs.filter(~col("held_out")))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def _has_letter(text: Column) -> Column:
    return coalesce(text.rlike(r"\p{L}"), lit(False))


def _prediction_column(identifier: Identifier) -> Column:
    @arrow_udf("lang_pred string, score double, cross_entropy double, rejected boolean")
    def predict(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, has_letter in batches:
            for rows in slice_by_size(pc.binary_length(texts)):
                yield _predict(
                    identifier,
                    texts[rows],
                    has_letter[rows].to_numpy(zero_copy_only=False),
                )

    return predict("text", _has_letter(col("text")))


def _predict(
    identifier: Identifier, texts: pa.Array, has_letter: np.ndarray
) -> pa.StructArray:
    if identifier.models is None:
        zero_scores = np.zeros(len(texts))
        columns = [
            [UNDETERMINED] * len(texts),
            zero_scores,
            pa.nulls(len(texts), pa.float64()),
            ~has_letter,
        ]
    else:
        entropies, lengths = compute_cross_entropies(identifier.models, texts)
        predicted_ids = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        # Characters are highly correlated, so scale the log odds by the square root of the length.
        odds = np.exp2((min_entropy[:, None] - entropies) * np.sqrt(lengths)[:, None])
        baselines, noise, margin = identifier.calibration
        columns = [
            np.where(
                has_letter,
                np.array(identifier.languages, object)[predicted_ids],
                UNDETERMINED,
            ),
            has_letter / odds.sum(axis=1),
            pa.array(min_entropy, mask=~has_letter),
            ~has_letter
            | (
                min_entropy
                > baselines[predicted_ids]
                + np.maximum(noise * _noise_scale(lengths), margin)
            ),
        ]
    return pa.record_batch(
        columns, ["lang_pred", "score", "cross_entropy", "rejected"]
    ).to_struct_array()


def _noise_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + NOISE_SCALE_CHARS / lengths)


def _calibrate(
    held_out: DataFrame, models: CharModels, false_rejection_rate: float
) -> Calibration:
    @arrow_udf("entropies array<double>, length bigint")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_size(pc.binary_length(texts)):
                entropies, lengths = compute_cross_entropies(models, texts[rows])
                yield pa.record_batch(
                    {"entropies": list(entropies), "length": lengths}
                ).to_struct_array()

    scored = (
        with_struct_fields(held_out, score_texts("text"))
        .select("language", "entropies", "length")
        .collect()
    )
    language_ids = np.arange(len(models.shares))
    # A language with no held-out texts keeps an infinite baseline, so its predictions are never rejected.
    baselines = np.full(len(language_ids), np.inf)
    if not scored:
        return Calibration(baselines)
    labels, entropies, lengths = map(np.array, zip(*scored))
    for language_id in np.unique(labels):
        baselines[language_id] = np.median(
            entropies[labels == language_id, language_id]
        )

    def compute_excess(model_mask: np.ndarray) -> np.ndarray:
        masked_entropies = np.where(
            model_mask & np.isfinite(baselines), entropies, np.inf
        )
        return masked_entropies.min(axis=1) - baselines[masked_entropies.argmin(axis=1)]

    noise = np.quantile(
        compute_excess(True) / _noise_scale(lengths),
        1 - false_rejection_rate,
        method="higher",
    )
    # Simulate an unknown language by excluding the model for each text's true language.
    margin = (
        np.median(compute_excess(labels[:, None] != language_ids)) / 2
        if np.isfinite(baselines).sum() > 1
        else 0.0
    )
    return Calibration(baselines, max(noise, 0.0), margin)
