import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm.arrays import mix64
from eventlake.llm.recompression import anchor_windows, recompress
from eventlake.llm.substring_dedup import remove_repeats
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    apply_random_edits,
    generate_text,
    make_texts_df,
    remove_duplicate_spans,
    split_words,
)

small_vocab_word_lists = st.lists(st.integers(0, 3), max_size=60)


def hash_words(words) -> np.ndarray:
    return mix64(np.array(words, np.uint64))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=60),
    small_vocab_word_lists,
    small_vocab_word_lists,
)
def test_window_anchor_is_independent_of_context(window, prefix, suffix):
    (expected_anchor,) = anchor_windows(
        hash_words(window), np.array([0, len(window)]), len(window)
    ).anchor
    words = prefix + window + suffix
    anchors = anchor_windows(hash_words(words), np.array([0, len(words)]), len(window))
    assert np.repeat(anchors.anchor, anchors.windows)[len(prefix)] == expected_anchor


def test_recompression_shortens_text_and_adjacent_windows_share_anchors():
    word_hashes = hash_words(range(100_000))
    assert len(recompress(word_hashes, 3).name) < 0.45 * len(word_hashes)
    assert (
        len(anchor_windows(word_hashes, np.array([0, len(word_hashes)]), 35).anchor)
        < len(word_hashes) / 11
    )


@pytest.mark.parametrize("window", [1, 6, 16, 35])
def test_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    base_text = generate_text(1, 400)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(30)]
    texts += [apply_random_edits(base_text, n, n % 7) for n in range(12)]
    texts += [
        f"{generate_text(n, n)} {' '.join(generate_text(2, 200).split()[n : 2 * n + 20])} {generate_text(n + 50, 9)}"
        for n in range(40)
    ]
    texts += [
        "x " * 35,
        "y " * 36,
        "p q r " * 40,
        f"{generate_text(99, 30)} {'z ' * 30} {generate_text(98, 30)}",
        None,
        "",
        " ",
    ]
    expected = [
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(split_words(deduped_text)),
            deduped_text,
        )
        for doc_id, (text, deduped_text) in enumerate(
            zip(texts, remove_duplicate_spans(texts, window))
        )
    ]
    assert_rows(
        remove_repeats(make_texts_df(spark, texts), window).drop("text", "removed"),
        expected,
    )


def test_removed_spans_are_reported_and_windows_do_not_cross_documents(spark):
    texts = ["a b c x a\n b\tc", "a b c", "p q", "r s", "p q r s"]
    rows = (
        remove_repeats(make_df(spark, enumerate(texts), TEXTS_SCHEMA).coalesce(1), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in rows] == ["x", "", "p q", "r s", "p q r s"]
    assert [row.removed for row in rows] == [[(0, 3), (4, 7)], [(0, 3)], [], [], []]


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "g h i j"),
        (None, "h i j k"),
        (None, "l m n"),
    ]
    deduped_df = remove_repeats(make_df(spark, rows, TEXTS_SCHEMA), 3)
    assert_rows(
        deduped_df.select("kept_text"),
        [("",), ("",), ("d e f",), ("g",), ("k",), ("l m n",)],
    )


def test_removes_duplicate_span_at_both_ends_of_long_document(spark):
    passage = generate_text(1, 50)
    middle = " ".join(map(str, range(500_000)))
    (row,) = remove_repeats(
        make_texts_df(spark, [f"{passage} {middle} {passage}"])
    ).collect()
    assert (row.n_removed, row.kept_text) == (100, middle)
