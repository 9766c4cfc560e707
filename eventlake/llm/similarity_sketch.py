"""Fast similarity sketches and exact intersection sizes for sets of word shingles.

The sketch follows Dahlgaard, Knudsen and Thorup ("Fast Similarity Sketching", 2017). Each round hashes
every shingle into one of t bins, and a bin keeps the minimum value from the first round that hits it.
After t rounds, each further round assigns all shingles to a single bin, so every bin gets filled. Two
sets match in a bin with probability equal to their Jaccard similarity, and the number of matching bins
obeys Chernoff bounds as with t independent MinHashes. Sketching n shingles costs O(n + t log t) rather
than O(n t).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlake.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    hash_words,
    concat_ranges,
    mix64,
    make_span_hasher,
    split_words,
)
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

EMPTY_BIN = np.iinfo(np.uint64).max
# Number of low bits of a bin that store the hash value. The high bits store the round number.
VALUE_BITS = 44
MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, and the count per text.

    ASCII letters are lowercased. A text with at least one word but fewer than ``width`` yields one shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], counts)
    shingles = make_span_hasher(hash_words(words))(
        starts, starts + np.repeat(np.minimum(lengths, width), counts)
    )

    offsets = lengths_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = change_mask(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], np.diff(lengths_to_offsets(is_first)[offsets])


def compute_sketches(
    shingles: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one sketch row of ``n_bins`` values per set. All sets must be non-empty."""
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN, np.uint64)
    active_rows = np.arange(len(sizes))
    row_offsets = np.repeat(active_rows * n_bins, sizes)
    for round_idx in range(2 * n_bins):
        hashes = mix64(shingles, round_idx)
        bin_indices = (hashes >> np.uint64(VALUE_BITS)).view(
            np.int64
        ) * n_bins >> 64 - VALUE_BITS
        values = hashes & np.uint64((1 << VALUE_BITS) - 1) | np.uint64(
            round_idx << VALUE_BITS
        )
        np.minimum.at(
            sketches.reshape(-1),
            row_offsets + (bin_indices if round_idx < n_bins else round_idx - n_bins),
            values,
        )

        has_empty_bins = sketches[active_rows].max(axis=1) == EMPTY_BIN
        if not has_empty_bins.any():
            break
        if not has_empty_bins.all():
            is_active = np.repeat(has_empty_bins, sizes[active_rows])
            active_rows = active_rows[has_empty_bins]
            shingles = shingles[is_active]
            row_offsets = row_offsets[is_active]
    return sketches


def hash_bands(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each sketch's equal-width LSH bands, salting by position so different bands hash differently."""
    n_rows, n_bins = sketches.shape
    salted = mix64(sketches ^ mix64(np.arange(n_bins, dtype=np.uint64)))
    return salted.reshape(n_rows, n_bands, n_bins // n_bands).sum(axis=2).view(np.int64)


def count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in ``rows`` with every other set."""
    shingle_ids = pa.array(shingles).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(shingle_ids) > 1
    shared_mask = is_shared[shingle_ids]
    col_indices = (np.cumsum(is_shared) - 1)[shingle_ids[shared_mask]]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[shared_mask]

    # Multiply 0/1 incidence matrices one block of shingles at a time. Within a block, float32 is exact.
    overlaps = np.zeros((len(rows), len(sizes)), np.int64)
    n_columns = int(is_shared.sum())
    width = max(MATRIX_CELLS // len(sizes), 1)
    for start in range(0, n_columns, width):
        incidence = np.zeros((len(sizes), min(width, n_columns - start)), np.float32)
        in_block = (col_indices >= start) & (col_indices < start + width)
        incidence[set_indices[in_block], col_indices[in_block] - start] = 1
        overlaps += (incidence[rows] @ incidence.T).astype(np.int64)
    return overlaps
