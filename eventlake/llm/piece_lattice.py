"""SentencePiece segmentation lattice with Viterbi and n-best decoding.

Nodes are byte offsets and edges are pieces. A path's score is the sum of its piece scores. The lattice
splits at every node that no edge spans, and the resulting segments are decoded independently.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, count

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from eventlake.llm.arrays import concat_ranges
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# SentencePiece's whitespace marker, and its penalty for unknown characters relative to the lowest piece score.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()
UNKNOWN_PENALTY = 10


class Vocabulary:
    """A model's pieces stored as a trie over UTF-8 bytes, with whitespace markers replaced by spaces.

    ``scores`` holds the model's scores. If all are integers, they are treated as ranks and replaced by
    Zipf log-probabilities.
    """

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.unknown = processor.unk_id()
        self.prefix = self.normalize(b"a").removesuffix(b"a")
        self.scores = np.array(
            processor.get_score(list(range(len(processor)))), np.float64
        )
        self.surfaces: list[bytes] = []
        self.byte_ids = np.full(256, -1, np.int32)

        # State 0 is the root, and entry n of ``transitions`` leads to state n + 1.
        transitions, piece_by_state = {}, {}
        for piece_id, piece in enumerate(
            processor.id_to_piece(list(range(len(processor))))
        ):
            if processor.is_byte(piece_id):
                surface = bytes.fromhex(piece[3:5])
                self.byte_ids[surface[0]] = piece_id
            elif piece_id == self.unknown or processor.is_control(piece_id):
                surface = processor.decode([piece_id]).encode()
            else:
                surface = piece.encode().replace(SPACE_MARK, b" ")
                state = 0
                if not processor.is_unused(piece_id):
                    for byte in surface:
                        state = transitions.setdefault(
                            state << 8 | byte, len(transitions) + 1
                        )
                    piece_by_state[state] = piece_id
            self.surfaces.append(surface)

        piece_ids = list(piece_by_state.values())
        self.steps = pd.Index(list(transitions))
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(piece_by_state)] = piece_ids
        if (self.scores == self.scores.round()).all():
            self.scores[piece_ids] = _zipf_log_probs(len(piece_ids))
        self.has_bytes = bool((self.byte_ids >= 0).all())
        self.scores[self.byte_ids if self.has_bytes else self.unknown] = (
            self.scores[piece_ids].min() - UNKNOWN_PENALTY
        )
        self.splits_at_spaces = not any(
            b" " in self.surfaces[piece_id].lstrip(b" ") for piece_id in piece_ids
        )

    def normalize(self, text: bytes) -> bytes:
        """Apply the model's normalization, preserving literal whitespace markers if the text is otherwise unchanged."""
        normalized = (self.processor.normalize(text) or b"").replace(SPACE_MARK, b" ")
        if SPACE_MARK in text and normalized.endswith(
            plain_text := text.replace(SPACE_MARK, b" ")
        ):
            return normalized.removesuffix(plain_text) + text
        return normalized


class Lattice:
    """The lattice for a batch of words, with the Viterbi path of each segment.

    Segment n runs from node ``cuts[n]`` to the next cut. Its best path is the slice of ``pieces`` given by
    ``piece_bounds`` and has score ``scores[n]``. ``gaps[n]`` is its margin over the second-best path.
    """

    def __init__(
        self, vocabulary: Vocabulary, text: np.ndarray, word_bounds: np.ndarray
    ):
        self._start, self._end, self._piece = start, end, piece = _find_edges(
            vocabulary, text, word_bounds
        )
        self._score = vocabulary.scores[piece]
        num_nodes = len(text) + 1
        spanning_edge_counts = np.cumsum(
            np.bincount(start + 1, minlength=num_nodes)
            - np.bincount(end, minlength=num_nodes)
        )
        is_cut = spanning_edge_counts == 0
        self.cuts = np.flatnonzero(is_cut)
        self._segment = (np.cumsum(is_cut, dtype=np.int32) - 1)[start]

        # The forward pass advances one byte at a time, vectorized across segments. Each uses node 0 as its source.
        forward = np.full(num_nodes, -np.inf)
        forward[0] = 0
        source = np.where(is_cut[start], 0, start)
        depth = end - self.cuts[self._segment]
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for edges in np.split(by_depth, np.cumsum(np.bincount(depth))[:-1]):
            np.maximum.at(
                forward, end[edges], forward[source[edges]] + self._score[edges]
            )
        self._ahead, self.scores = forward[source], forward[self.cuts[1:]]

        # Break ties between a node's incoming edges by taking the last one, which is the longest.
        loss = forward[end] - (self._ahead + self._score)
        best_edges = np.flatnonzero(loss == 0)
        backpointers = np.zeros(num_nodes, np.intp)
        np.maximum.at(backpointers, end[best_edges], best_edges)
        loss[backpointers[end[best_edges]]] = np.inf
        margins = np.full(num_nodes, np.inf)
        np.minimum.at(margins, end, loss)

        on_path = np.zeros(num_nodes, bool)
        frontier = self.cuts[1:]
        while len(frontier):
            on_path[frontier] = True
            frontier = start[backpointers[frontier]]
            frontier = frontier[~is_cut[frontier]]
        self.pieces, self.piece_bounds = (
            piece[backpointers[on_path]],
            np.cumsum(on_path)[self.cuts],
        )
        self.gaps = np.minimum.reduceat(margins[on_path], self.piece_bounds[:-1])

    def incoming_edges(self, segments: np.ndarray) -> dict[int, list[tuple]]:
        """Map each node in ``segments`` to its incoming edges as (start, piece, score, forward score of start)."""
        edge_indices = np.flatnonzero(np.isin(self._segment, segments, kind="table"))
        columns = (self._end, self._start, self._piece, self._score, self._ahead)
        incoming = defaultdict(list)
        for end, *edge in zip(*(column[edge_indices].tolist() for column in columns)):
            incoming[end].append(edge)
        return incoming

    def best_paths(
        self, segments: Sequence[int], incoming: dict
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through a sequence of segments, best first, as (score gap to the best path, pieces).

        Runs a backward A* search with each node's forward score as the heuristic. The heuristic is exact,
        so a partial path is extended only if it is the next to be completed.
        """
        starts = self.cuts[segments].tolist()
        ends = self.cuts[1:][segments].tolist()
        prefix_scores = [0.0, *accumulate(self.scores[segments].tolist())]
        # Break ties in LIFO order, otherwise paths with equal estimates would be explored breadth-first.
        tiebreaker = count(0, -1)
        heap = [
            (
                -prefix_scores[-1],
                next(tiebreaker),
                len(segments) - 1,
                ends[-1],
                0.0,
                None,
            )
        ]
        while heap:
            _, _, segment_idx, node, suffix_score, path = heapq.heappop(heap)
            if node == starts[segment_idx]:
                if segment_idx == 0:
                    yield prefix_scores[-1] - suffix_score, _backtrack_path(
                        path, len(segments)
                    )
                    continue
                segment_idx, node = segment_idx - 1, ends[segment_idx - 1]
            for start, piece, score, forward_score in incoming[node]:
                estimate = (
                    prefix_scores[segment_idx] + forward_score + score + suffix_score
                )
                heapq.heappush(
                    heap,
                    (
                        -estimate,
                        next(tiebreaker),
                        segment_idx,
                        start,
                        suffix_score + score,
                        (segment_idx, piece, path),
                    ),
                )


def _zipf_log_probs(num_pieces: int) -> np.ndarray:
    """Return Zipf log-probabilities in rank order, rounded to single precision so that their sums are exact."""
    weights = 1 / np.arange(1, num_pieces + 1)
    return np.log(weights / weights.sum()).astype(np.float32)


def _backtrack_path(path: tuple | None, num_segments: int) -> list[list[int]]:
    pieces = [[] for _ in range(num_segments)]
    while path:
        segment_idx, piece, path = path
        pieces[segment_idx].append(piece)
    return pieces


def _find_edges(
    vocabulary: Vocabulary, text: np.ndarray, word_bounds: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end and piece of every edge by traversing the trie from all character offsets at once."""
    is_word_end = np.zeros(len(text) + 1, bool)
    is_word_end[word_bounds] = True
    char_starts = np.flatnonzero(text & 0xC0 != 0x80).astype(np.int32)
    char_lengths = np.zeros(len(text), np.int32)
    char_lengths[char_starts] = np.diff(char_starts, append=len(text))

    edges, is_unknown = [], char_lengths > 0
    start = char_starts
    state = np.zeros(len(char_starts), np.int64)
    for length in count(1):
        state = (
            vocabulary.steps.get_indexer(state << 8 | text[start + (length - 1)]) + 1
        )
        piece = vocabulary.piece_at[state]
        match_starts = start[piece >= 0]
        edges.append((match_starts, match_starts + length, piece[piece >= 0]))
        is_unknown[match_starts[char_lengths[match_starts] == length]] = False
        can_extend = (state > 0) & ~is_word_end[start + length]
        start = start[can_extend]
        state = state[can_extend]
        if not len(start):
            break

    unknown_starts = np.flatnonzero(is_unknown)
    if vocabulary.has_bytes:
        byte_offsets = concat_ranges(unknown_starts, char_lengths[unknown_starts])
        edges.append(
            (byte_offsets, byte_offsets + 1, vocabulary.byte_ids[text[byte_offsets]])
        )
    else:
        edges.append(
            (
                unknown_starts,
                unknown_starts + char_lengths[unknown_starts],
                np.full(len(unknown_starts), vocabulary.unknown),
            )
        )
    return [np.concatenate(column, dtype=np.int32) for column in zip(*edges)]
