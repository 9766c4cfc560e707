import struct
from itertools import islice

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from eventlake.llm.piece_lattice import Lattice, Vocabulary
from eventlake.llm.sentence_pieces import (
    apply_edits,
    decode,
    document_pieces,
    encode,
    load_vocabulary,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import generate_text, make_texts_df

# Pieces and scores for a synthetic unigram model, including ties and a piece that crosses a word boundary.
TINY_VOCAB_SCORES = {
    "▁": -2,
    "a": -1,
    "b": -1.5,
    "ab": -2.5,
    "ba": -2.25,
    "aa": -2,
    "▁a": -2.125,
    "bab": -3.0625,
    "a▁b": -4.25,
}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\tb\r\nc\0",
    "▁ as written",
    "<s> <0x41> <unk>",
    "🦉 ﬁ 𝔘 é́ 数据",
    "1234.5",
]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece model protobuf with the unknown piece followed by the given normal pieces."""
    pieces = [
        (b"<unk>", 0, 2),
        *((piece.encode(), score, 1) for piece, score in scores.items()),
    ]
    entries = [
        b"\n%c%s\x15%s\x18%c"
        % (len(piece), piece, struct.pack("<f", score), piece_type)
        for piece, score, piece_type in pieces
    ]
    return b"".join(b"\n%c%s" % (len(entry), entry) for entry in entries)


def score_all_segmentations(text: bytes, scores: dict[bytes, float]) -> list[float]:
    """Return the score of every possible segmentation of the text."""
    prefixes = [
        (end, scores[text[:end]])
        for end in range(1, len(text) + 1)
        if text[:end] in scores
    ]
    return (
        [
            score + suffix_score
            for end, score in prefixes
            for suffix_score in score_all_segmentations(text[end:], scores)
        ]
        if text
        else [0.0]
    )


def collect_segmentations(encoded_df) -> list[list[tuple]]:
    """Collect each document's (score, piece IDs) pairs, best first, with documents ordered by doc_id."""
    alternatives = transform(
        "alternatives",
        lambda alt: F.struct(alt.score, apply_edits(col("pieces"), alt.edits)),
    )
    rows = encoded_df.withColumn("others", alternatives).orderBy("doc_id").collect()
    return [[(row.score, row.pieces), *map(tuple, row.others)] for row in rows]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@settings(deadline=None)
@given(st.text("ab ", min_size=1, max_size=12))
def test_best_paths_yields_all_paths_in_score_order(text):
    lattice = Lattice(
        Vocabulary(build_unigram_model(TINY_VOCAB_SCORES)),
        np.frombuffer(text.encode(), np.uint8),
        np.array([0, len(text)]),
    )
    segments = np.arange(len(lattice.scores))
    paths = islice(lattice.best_paths(segments, lattice.incoming_edges(segments)), 5000)
    scores = {
        piece.replace("▁", " ").encode(): score
        for piece, score in TINY_VOCAB_SCORES.items()
    }
    expected = sorted(score_all_segmentations(text.encode(), scores), reverse=True)
    assert [lattice.scores.sum() - loss for loss, _ in paths] == expected
    assert lattice.gaps.min() == expected[0] - [*expected, -np.inf][1]


def test_n_best_segmentations_match_brute_force(spark, vocabulary):
    texts = ["a", "to be or", "hello world", "in a x y z it", "déjà  vu", "the the the"]
    scores = {
        surface: score
        for surface, score in zip(vocabulary.surfaces[259:], vocabulary.scores[259:])
    }
    for text, segmentations in zip(
        texts,
        collect_segmentations(
            encode(make_texts_df(spark, texts), vocabulary, n_best=6)
        ),
    ):
        assert [score for score, _ in segmentations] == sorted(
            score_all_segmentations(f" {text}".encode(), scores), reverse=True
        )[:6]
        assert len({tuple(ids) for _, ids in segmentations}) == len(segmentations)
        for score, ids in segmentations:
            assert (
                vocabulary.processor.decode(ids) == text
                and vocabulary.scores[ids].sum() == score
            )


def test_unigram_ranking_matches_sentencepiece(spark):
    tiny_vocab = Vocabulary(build_unigram_model(TINY_VOCAB_SCORES))
    texts = ["abab aab  ba bab", "a b a b", "b", "ab?ba"]
    for text, segmentations in zip(
        texts,
        collect_segmentations(
            encode(make_texts_df(spark, texts), tiny_vocab, n_best=8)
        ),
    ):
        reference_ids = tiny_vocab.processor.nbest_encode_as_ids(text, 8)
        assert [score for score, _ in segmentations] == [
            tiny_vocab.scores[ids].sum() for ids in reference_ids
        ]


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        None,
        generate_text(1, 500_000),
        "a" * 20_000,
        "数" * 50_000,
    ]
    decoded_df = decode(encode(make_texts_df(spark, texts), vocabulary), vocabulary)
    assert_rows(decoded_df.select("doc_id", "decoded"), enumerate(texts))


def test_encode_handles_null_and_empty_texts(spark, vocabulary):
    rows = (
        encode(make_texts_df(spark, [None, "", "the"]), vocabulary, n_best=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[2:] for row in rows[:2]] == [(None, None, None), ([], 0.0, [])]
    assert rows[2].alternatives == []


def test_decode_handles_control_and_invalid_ids(spark, vocabulary):
    pieces_df = make_df(
        spark,
        [([1, 272, 2],), ([272, None, -1, 32_000],), ([258],)],
        "pieces array<int>",
    )
    assert [row.decoded for row in decode(pieces_df, vocabulary).collect()] == [
        "the",
        "the ⁇  ⁇  ⁇ ",
        "�",
    ]


def test_all_corpus_documents_round_trip(spark, sample):
    counts_df = document_pieces(spark, sample).groupBy("round_trip").count()
    assert counts_df.collect() == [
        (True, spark.read.parquet(f"{sample}/documents.parquet").count())
    ]
