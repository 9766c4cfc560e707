"""Encode texts into their n-best SentencePiece segmentations, and decode them back to text.

Segmentations are ranked by the sum of their pieces' log-probabilities. For a unigram model this matches
the model's own ranking. A BPE model only has merge ranks, which are converted to probabilities using
Zipf's law. Its best path decodes to the same text, but may differ from the result of greedy merging.

No shuffle is needed. A task builds the lattice once per distinct word in each slice of texts. The other
n - 1 paths of a text can only deviate from the best path in the n - 1 segments with the smallest score
gaps, so the search is limited to those segments regardless of text length.
"""

import os
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrow_udf,
    col,
    concat,
    reverse,
    size,
)
from pyspark.sql.pandas.types import from_arrow_type

from eventlake.llm.arrays import (
    as_bytes,
    lengths_to_offsets,
    change_mask,
    concat_ranges,
    slice_by_size,
)
from eventlake.llm.corpus import read_corpus, with_struct_fields
from eventlake.llm.piece_lattice import Lattice, Vocabulary
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"
SLICE_PIECES = 1 << 20

PIECES_TYPE = pa.list_(pa.int32())
EDITS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "length": pa.int32(), "pieces": PIECES_TYPE})
)
ALTERNATIVES_TYPE = pa.list_(pa.struct({"score": pa.float64(), "edits": EDITS_TYPE}))
ENCODING_TYPE = pa.struct(
    {"pieces": PIECES_TYPE, "score": pa.float64(), "alternatives": ALTERNATIVES_TYPE}
)
VERIFIED_ENCODING_TYPE = pa.struct([*ENCODING_TYPE, pa.field("round_trip", pa.bool_())])


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file on the driver, defaulting to the standard model in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
    ) as model_file:
        return Vocabulary(model_file.read())


def encode(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4, verify: bool = False
) -> DataFrame:
    """Add the best segmentation's ids as ``pieces``, its ``score``, and the runners-up as ``alternatives``.

    Up to ``n_best - 1`` alternatives are returned, best first. Each holds its score and the edits that
    ``apply_edits`` applies to ``pieces`` to reconstruct it. Ties are broken deterministically. An
    out-of-vocabulary character is encoded as bytes, or as the unknown piece if the model has no byte
    fallback. With ``verify``, the same task also decodes ``pieces``, and ``round_trip`` indicates whether
    the result matches the text exactly.

    Null text yields nulls, and empty text yields no pieces. Texts are never truncated. Only ``text`` is
    read, so duplicate rows get identical results. Empty input yields empty output. Other columns are
    preserved unless they share a name with an added column.
    """
    if n_best < 1:
        raise ValueError("At least the best segmentation is needed")
    decode_batch = _make_decoder(vocabulary)

    @arrow_udf(from_arrow_type(VERIFIED_ENCODING_TYPE if verify else ENCODING_TYPE))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_size(pc.binary_length(texts)):
                encoded = _encode(vocabulary, texts[rows], n_best)
                yield (
                    _with_round_trip_check(
                        encoded, decode_batch(encoded.field("pieces")), texts[rows]
                    )
                    if verify
                    else encoded
                )

    return with_struct_fields(docs, encode_udf("text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``pieces`` into a ``decoded`` text column, replacing any existing column of that name.

    Null input yields null, and control pieces are skipped. Null or out-of-range ids are treated as the
    unknown piece, and invalid UTF-8 bytes become replacement characters.
    """
    decode_batch = _make_decoder(vocabulary)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in slice_by_size(id_lists.value_lengths(), SLICE_PIECES):
                yield decode_batch(id_lists[rows])

    return df.withColumn("decoded", decode_udf("pieces"))


def apply_edits(pieces: Column, edits: Column) -> Column:
    """Reconstruct an alternative's ids. Each edit replaces ``length`` pieces at the zero-based ``start``."""

    def splice(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.start + edit.length + 1, size(ids))
        return concat(F.slice(ids, 1, edit.start), edit.pieces, suffix)

    return aggregate(reverse(edits), pieces, splice)


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips exactly."""
    vocabulary = load_vocabulary(model_path)
    decoded = decode(encode(read_corpus(spark, data_dir), vocabulary), vocabulary)
    summary_columns = {
        "n_pieces": array_size("pieces"),
        "round_trip": col("decoded").eqNullSafe(col("text")),
    }
    return decoded.withColumns(summary_columns).select(
        "doc_id", "n_pieces", "pieces", "score", "alternatives", "round_trip"
    )


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    surfaces = pa.array(vocabulary.surfaces)
    unk_id = vocabulary.unknown
    prefix = vocabulary.prefix

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        piece_bytes = surfaces.take(
            np.where((ids >= 0) & (ids < len(surfaces)), ids, unk_id)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, piece_bytes), b"")
        texts = [
            text.removeprefix(prefix).decode(errors="replace")
            for text in as_bytes(joined)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return decode_batch


def _with_round_trip_check(
    encoded: pa.StructArray, decoded: pa.Array, texts: pa.Array
) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [*encoded.flatten(), pc.equal(decoded, texts).fill_null(True)],
        type=VERIFIED_ENCODING_TYPE,
    )


def _encode(vocabulary: Vocabulary, texts: pa.Array, n_best: int) -> pa.StructArray:
    lattice, segments, text_offsets = _segment(vocabulary, texts)
    piece_counts = np.diff(lattice.piece_bounds)[segments]
    segment_offsets = lengths_to_offsets(piece_counts)
    pieces = lattice.pieces[concat_ranges(lattice.piece_bounds[segments], piece_counts)]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(text_offsets))
    scores = np.bincount(text_indices, lattice.scores[segments], len(texts)).astype(
        np.float64
    )

    gaps = lattice.gaps[segments]
    candidates = [
        start + _smallest_k_indices(gaps[start:end], n_best - 1)
        for start, end in zip(text_offsets, text_offsets[1:])
    ]
    incoming = lattice.incoming_edges(segments[np.concatenate(candidates)])
    piece_offsets = segment_offsets[text_offsets]
    alternatives = [
        list(
            islice(
                _iter_alternatives(
                    lattice,
                    incoming,
                    segments[indices],
                    segment_offsets[indices] - text_start,
                    score,
                ),
                n_best - 1,
            )
        )
        for indices, text_start, score in zip(
            candidates, piece_offsets, scores.tolist()
        )
    ]
    columns = [
        pa.ListArray.from_arrays(piece_offsets, pieces),
        scores,
        pa.array(alternatives, ALTERNATIVES_TYPE),
    ]
    return pa.StructArray.from_arrays(
        columns, fields=list(ENCODING_TYPE), mask=texts.is_null()
    )


def _segment(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return the lattice of distinct words, the texts' flattened segment ids, and per-text offsets into them."""
    normalized = [vocabulary.normalize(text) for text in as_bytes(texts)]
    content = b"".join(normalized)
    byte_offsets = lengths_to_offsets([len(text) for text in normalized])
    is_space = np.frombuffer(content, np.uint8) == ord(" ")
    is_word_start = np.append(
        is_space & change_mask(is_space) & vocabulary.splits_at_spaces, True
    )
    is_word_start[byte_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()

    distinct_offsets = lengths_to_offsets(pc.binary_length(words.dictionary).to_numpy())
    distinct_bytes = np.frombuffer(
        words.dictionary.buffers()[2], np.uint8, distinct_offsets[-1]
    )
    lattice = Lattice(vocabulary, distinct_bytes, distinct_offsets)
    first_segment = np.searchsorted(lattice.cuts, distinct_offsets)
    word_ids = words.indices.to_numpy()
    counts = np.diff(first_segment)[word_ids]
    return (
        lattice,
        concat_ranges(first_segment[word_ids], counts),
        lengths_to_offsets(counts)[np.searchsorted(word_offsets, byte_offsets)],
    )


def _smallest_k_indices(gaps: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of up to ``k`` smallest finite values, breaking ties by lowest index."""
    threshold = np.partition(gaps, k)[k] if len(gaps) > k else np.inf
    candidates = np.flatnonzero(gaps <= min(threshold, np.finfo(np.float64).max))
    return np.sort(candidates[np.argsort(gaps[candidates], kind="stable")[:k]])


def _iter_alternatives(
    lattice: Lattice,
    incoming: dict,
    segments: np.ndarray,
    starts: np.ndarray,
    best_score: float,
) -> Iterator[dict]:
    """Yield the alternative paths through the given segments of a text, as edits to the best path."""
    if not len(segments):
        return
    offsets = lattice.piece_bounds
    best_path = [
        lattice.pieces[offsets[segment] : offsets[segment + 1]].tolist()
        for segment in segments.tolist()
    ]
    for loss, path in lattice.best_paths(segments, incoming):
        if edits := [
            (start, len(old), new)
            for start, old, new in zip(starts.tolist(), best_path, path)
            if new != old
        ]:
            yield {"score": best_score - loss, "edits": edits}
