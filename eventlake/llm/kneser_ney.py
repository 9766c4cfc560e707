"""Character n-gram language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

    P(c | context) = share(context + c) + backoff(context) * P(c | context without its first character)

``share`` is the discounted count divided by the context total, and ``backoff`` is the probability mass
reserved by discounting. The highest order uses raw counts; lower orders use continuation counts (the number
of distinct preceding characters). Both weights are computed in Spark and stored per language in arrays
sorted by n-gram hash.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, get, posexplode, when

from eventlake.llm.arrays import (
    GOLDEN_GAMMA,
    as_bytes,
    lengths_to_offsets,
    slice_text_batches,
)
from eventlake.operators.lookup import lookup
from eventlake.storage.scratch import interim_tables
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

PADDING, SPACE = 0, ord(" ")
# Base probability of a character: roughly uniform over all Unicode letters.
UNIFORM_PROBABILITY = 2.0**-17
# Log probabilities are summed as fixed-point integers, so that results do not depend on neighbouring rows.
FIXED_POINT_SCALE = 1 << 20
BLOCK_CHARS = 3 << 20


class HashLookup(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def find(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharModels(NamedTuple):
    """One n-gram model per language; ``alphabet`` maps code points to the normalised characters they use."""

    order: int
    alphabet: np.ndarray
    shares: list[HashLookup]
    backoffs: list[HashLookup]


def fit_models(
    texts: DataFrame, num_languages: int, order: int, max_entries: int
) -> CharModels:
    """Train on ``text`` for each zero-based ``language`` id; raise if the models exceed ``max_entries`` n-grams."""
    alphabet = _build_alphabet()
    schema = "language int, grams array<bigint>, contexts array<bigint>, count bigint"
    grouped = texts.mapInArrow(partial(_count_ngrams, alphabet, order), schema).groupBy(
        "language", "grams", "contexts"
    )
    suffixes = grouped.agg(F.sum("count").alias("count")).select(
        "*", posexplode("grams").alias("level", "gram")
    )
    continuation_count = count_distinct(get("grams", col("level") + 1))

    with interim_tables(texts.sparkSession) as interim:
        counts = interim(
            suffixes.groupBy(
                "language", "level", "gram", get("contexts", "level").alias("context")
            ).agg(
                when(col("level") == order - 1, F.sum("count"))
                .otherwise(continuation_count)
                .alias("count")
            )
        )
        if counts.count() > max_entries:
            raise ValueError(
                f"The models would have over {max_entries} n-grams: lower the order or the sample"
            )
        weights = _smooth_counts(counts).toArrow()

    language_ids = weights["language"].to_numpy()

    def build_lookups(key_col: str, value_col: str) -> Iterator[HashLookup]:
        for language_weights in (
            weights.filter(language_ids == language_id)
            for language_id in range(num_languages)
        ):
            hashes, first_indices = np.unique(
                language_weights[key_col].to_numpy(), return_index=True
            )
            yield HashLookup(
                hashes, language_weights[value_col].to_numpy()[first_indices]
            )

    return CharModels(
        order,
        alphabet,
        [*build_lookups("gram", "share")],
        [*build_lookups("context", "backoff")],
    )


def compute_cross_entropies(
    models: CharModels, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a texts-by-languages matrix of cross-entropies in bits per character, and the normalised text lengths."""
    chars, offsets = _encode_characters(texts, models.alphabet, models.order)
    totals = np.zeros((len(texts), len(models.shares)), np.int64)
    for start, ngrams, ngram_ids in _iter_distinct_ngrams(chars, models.order):
        # Score each distinct n-gram once, and look up the hashes in ascending order.
        levels = [
            [np.unique(hashes, return_inverse=True) for hashes in pair]
            for pair in zip(*_suffix_hashes(ngrams))
        ]
        block_offsets = np.clip(offsets - start, 0, len(ngram_ids))
        text_indices = np.flatnonzero(np.diff(block_offsets))
        for language_id, (shares, backoffs) in enumerate(
            zip(models.shares, models.backoffs)
        ):
            probs = np.full(len(ngrams), UNIFORM_PROBABILITY)
            for (suffixes, suffix_ids), (contexts, context_ids) in levels:
                probs = (
                    shares.find(suffixes, 0)[suffix_ids]
                    + backoffs.find(contexts, 1)[context_ids] * probs
                )
            neg_log_probs = np.where(
                ngrams[:, -1] == PADDING, 0, -np.log2(probs) * FIXED_POINT_SCALE
            ).astype(np.int64)
            totals[text_indices, language_id] += np.add.reduceat(
                neg_log_probs[ngram_ids], block_offsets[text_indices]
            )
    lengths = np.diff(offsets) - _padding_length(models.order)
    return totals / (lengths[:, None] * FIXED_POINT_SCALE), lengths


def _smooth_counts(counts: DataFrame) -> DataFrame:
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts = counts.groupBy("language", "level").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    # Window partitions are bounded: a context has at most one row per character.
    context_window = Window.partitionBy("language", "context")
    total = F.sum("count").over(context_window)
    return lookup(counts, discounts, ["language", "level"]).select(
        "language",
        "gram",
        "context",
        ((col("count") - col("discount")) / total).cast("float").alias("share"),
        (F.sum("discount").over(context_window) / total).cast("float").alias("backoff"),
    )


@cache
def _build_alphabet() -> np.ndarray:
    """Build a code point table that lowercases letters and combining marks, and maps everything else to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else SPACE
            for c in chars
        ),
        np.int32,
    )


def _padding_length(order: int) -> int:
    return max(order - 1, 1)


def _encode_characters(
    texts: pa.Array, alphabet: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts and their offsets; each text is padding, then words surrounded by single spaces."""
    padding = _padding_length(order)
    padded = [
        " " * (padding + 1) + text.decode(errors="replace") + " "
        for text in as_bytes(texts)
    ]
    chars = alphabet[np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)]
    chars[
        lengths_to_offsets([len(text) for text in padded])[:-1, None]
        + np.arange(padding)
    ] = PADDING
    is_space = chars == SPACE
    chars = chars[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    return chars, np.append(np.flatnonzero(chars == PADDING)[::padding], len(chars))


def _iter_distinct_ngrams(
    chars: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's start offset, its distinct n-grams, and the index of the n-gram starting at each position."""
    all_ngrams = np.lib.stride_tricks.sliding_window_view(chars, order)
    for start in range(0, len(all_ngrams), BLOCK_CHARS):
        ngrams = all_ngrams[start : start + BLOCK_CHARS]
        encoded = pa.array(_hash_ngrams(ngrams)).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        positions = np.empty(len(encoded.dictionary), np.intp)
        positions[ngram_ids] = np.arange(len(ngrams))
        yield start, ngrams[positions], ngram_ids


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.int64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_GAMMA - (1 << 64)
    return hashes


def _suffix_hashes(ngrams: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the hashes of each n-gram's suffixes, shortest first, and the hashes of their contexts."""
    suffixes = [ngrams[:, start:] for start in reversed(range(ngrams.shape[1]))]
    return [_hash_ngrams(suffix) for suffix in suffixes], [
        _hash_ngrams(suffix[:, :-1]) for suffix in suffixes
    ]


def _count_ngrams(
    alphabet: np.ndarray, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        language_ids = batch["language"].to_numpy()
        for language_id in np.unique(language_ids):
            chars, _ = _encode_characters(
                batch["text"].filter(language_ids == language_id), alphabet, order
            )
            for _, ngrams, ngram_ids in _iter_distinct_ngrams(chars, order):
                is_valid = ngrams[:, -1] != PADDING
                counts = np.bincount(ngram_ids)[is_valid]
                offsets = np.arange(len(counts) + 1) * order
                hashes = (
                    pa.ListArray.from_arrays(offsets, np.ravel(h, "F"))
                    for h in _suffix_hashes(ngrams[is_valid])
                )
                columns = [np.full(len(counts), language_id), *hashes, counts]
                yield pa.record_batch(
                    columns, ["language", "grams", "contexts", "count"]
                )
