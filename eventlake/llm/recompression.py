"""Recompression of word sequences (Jez, "Recompression: A Simple and Powerful Technique", 2016).

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions symbols
into left and right by their hash and merges each adjacent left-right pair. A new symbol is identified
by a hash of its parts, so tasks assign consistent identifiers without coordination.

Whether a symbol is created depends only on a few surrounding words, called its context. Identical passages
therefore have the same interior symbols: those whose context lies entirely within the passage.
"""

from typing import NamedTuple

import numpy as np

from eventlake.llm.arrays import change_mask, concat_ranges, mix64, make_span_hasher
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

NO_SYMBOL = np.iinfo(np.uint64).max
POSITION_MASK = np.uint64(0xFFFFFFFF)


class Symbols(NamedTuple):
    """A sequence of symbols, each with a hash (``name``) and a context covering the word range ``[low, high)``."""

    name: np.ndarray
    low: np.ndarray
    high: np.ndarray


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share an ``anchor``.

    ``first`` is a run's start offset and ``windows`` its length. Equal ``content`` hashes mean equal windows.
    """

    anchor: np.ndarray
    content: np.ndarray
    first: np.ndarray
    windows: np.ndarray


def recompress(words: np.ndarray, rounds: int) -> Symbols:
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1)
    for round_idx in range(rounds):
        symbols = _compress_pairs(_compress_runs(symbols), round_idx)
    return symbols


def rounds_for_window(window_size: int) -> int:
    """Return the maximum number of rounds that keeps the mean context within half a window.

    Each round widens the context by at least a third.
    """
    rounds = 0
    while 12 * (4 / 3) ** rounds - 8 <= window_size / 2:
        rounds += 1
    return rounds


def anchor_windows(
    words: np.ndarray, text_bounds: np.ndarray, window_size: int
) -> WindowRuns:
    """Assign each sliding window of each text an anchor that depends only on the words in that window.

    The anchor is the interior top-level symbol with the minimum hash, so adjacent windows usually share it.
    The hash includes the context to prevent a common phrase from anchoring unrelated passages. A window
    with no interior symbol, such as one inside a long run, uses its own hash as the anchor.
    """
    hash_span = make_span_hasher(words)
    symbols = recompress(words, rounds_for_window(window_size))
    fits_window = (
        (symbols.low >= 0)
        & (symbols.high <= len(words))
        & (symbols.high - symbols.low <= window_size)
    )
    low = symbols.low[fits_window]
    high = symbols.high[fits_window]
    hashes = mix64(symbols.name[fits_window]) + hash_span(low, high)
    sort_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)

    starts = concat_ranges(
        text_bounds[:-1], np.maximum(np.diff(text_bounds) - window_size + 1, 0)
    )
    min_keys = _min_over_covering_ranges(
        len(words), np.maximum(high - window_size, 0), low + 1, sort_keys
    )[starts]
    run_indices = np.flatnonzero(
        np.where(
            min_keys == NO_SYMBOL,
            ~_is_run_interior(words, starts, window_size),
            change_mask(min_keys),
        )
    )
    run_starts = starts[run_indices]
    run_lengths = np.diff(run_indices, append=len(starts))
    min_keys = min_keys[run_indices]

    # A window's own hash combines the hashes of its two halves.
    midpoints = run_starts + window_size // 2
    has_symbol = min_keys != NO_SYMBOL
    anchors = mix64(hash_span(run_starts, midpoints)) + hash_span(
        midpoints, run_starts + window_size
    )
    anchors[has_symbol] = hashes[min_keys[has_symbol] & POSITION_MASK]
    return WindowRuns(
        anchors,
        hash_span(
            run_starts, run_starts + window_size + has_symbol * (run_lengths - 1)
        ),
        run_starts,
        run_lengths,
    )


def _is_run_interior(
    words: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return whether each window equals the two preceding windows in the same text.

    A repeated word thus yields two window runs regardless of its repeat count, and they match as duplicates.
    """
    run_ids = np.cumsum(change_mask(words), dtype=np.int32)
    is_interior = np.zeros(len(starts), bool)
    is_interior[2:] = (starts[2:] - starts[:-2] == 2) & (
        run_ids[starts[:-2]] == run_ids[starts[2:] + window_size - 1]
    )
    return is_interior


def _compress_runs(symbols: Symbols) -> Symbols:
    starts = np.flatnonzero(change_mask(symbols.name))
    lengths = np.diff(starts, append=len(symbols.name))
    hashes, is_run = symbols.name[starts], lengths > 1
    hashes[is_run] = mix64(mix64(hashes[is_run]) ^ lengths[is_run].astype(np.uint64))
    # The context includes the symbols on both sides, since they determine where the run ends.
    return _with_context(hashes, symbols, starts - 1, starts + lengths)


def _compress_pairs(symbols: Symbols, round_idx: int) -> Symbols:
    is_left = (symbols.name >> np.uint64(round_idx % 64) & np.uint64(1)).astype(bool)
    is_second = np.zeros(len(is_left) + 1, bool)
    is_second[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_second[:-1])
    hashes = symbols.name[starts]
    pair_indices = np.flatnonzero(is_second[starts + 1])
    hashes[pair_indices] = mix64(
        mix64(hashes[pair_indices], 1) + symbols.name[starts[pair_indices] + 1]
    )
    # Paired or not, a left symbol's context includes the next symbol, and a right symbol's the previous one.
    context_last = starts + is_left[starts]
    return _with_context(hashes, symbols, context_last - 1, context_last)


def _with_context(
    hashes: np.ndarray,
    children: Symbols,
    context_first: np.ndarray,
    context_last: np.ndarray,
) -> Symbols:
    """Build symbols whose contexts span the given children. An index past either end gives an out-of-bounds context."""
    return Symbols(
        hashes,
        np.append(children.low, -1)[context_first],
        np.append(children.high, 1 << 31)[context_last],
    )


def _min_over_covering_ranges(
    size: int, starts: np.ndarray, ends: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return, for each position, the minimum value among the ranges that contain it.

    Uses a reverse sparse table: two power-of-two blocks cover each range and propagate its value to their halves.
    """
    minima = np.full(size, NO_SYMBOL, np.uint64)
    levels = np.frexp(ends - starts)[1] - 1
    for level in range(levels.max(initial=0), -1, -1):
        width = 1 << level
        range_indices = np.flatnonzero(levels == level)
        minima[width:] = np.minimum(minima[width:], minima[:-width])
        np.minimum.at(minima, starts[range_indices], values[range_indices])
        np.minimum.at(minima, ends[range_indices] - width, values[range_indices])
    return minima
