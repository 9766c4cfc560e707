"""What tasks do with a batch of texts at once: slice it, split it into words and hash them."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Working arrays are up to a hundred times the size of the text, so batches are taken in slices.
SLICE_BYTES = 1 << 20

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole rows whose sizes, but for the last one's, add up to less than the limit."""
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(change_mask((np.cumsum(sizes) - sizes) // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(pc.binary_length(batch["text"])):
            yield batch[rows]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive lists starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A hash of 64-bit numbers that maps no two to the same."""
    values = values + np.uint64((seed + 1) * GOLDEN_GAMMA % (1 << 64))
    for shift, factor in SPLITMIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Python bytes for each text, empty for null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all the texts, and the bounds of each text among them."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = lists.flatten()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    is_empty = pc.binary_length(words).to_numpy() == 0
    return words.filter(~is_empty), offsets - np.searchsorted(
        np.flatnonzero(is_empty), offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(encoded.dictionary)), np.uint64
    )[encoded.indices]


def make_span_hasher(
    words: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """For hashed words: a function that hashes those from each start up to its end, in constant time."""
    powers, inverses = (
        np.cumprod(np.full(len(words), pow(GOLDEN_GAMMA, sign, 1 << 64), np.uint64))
        for sign in (1, -1)
    )
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers, out=sums[1:])
    return lambda starts, ends: mix64((sums[ends] - sums[starts]) * inverses[starts])
