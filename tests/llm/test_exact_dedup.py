import random
from functools import reduce

import pytest

from eventlake.llm.corpus import select_keyed_texts
from eventlake.llm.exact_dedup import drop_exact_duplicates, mark_copies
from eventlake.llm.fingerprints import BASE, PRIME, compute_fingerprints
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import TEXTS_SCHEMA, generate_text, make_texts_df, split_words


@pytest.mark.parametrize("chunk_bytes", [7, 1 << 16])
def test_fingerprint_matches_polynomial_hash_for_any_chunk_size(spark, chunk_bytes):
    texts = ["", "\0", "\0\0a", "seven b", "ÿ" * 40, generate_text(1, 300, "ru")]
    fingerprints_df = compute_fingerprints(
        select_keyed_texts(make_texts_df(spark, texts)), lambda text: text, chunk_bytes
    )
    contents = enumerate(text.encode() for text in texts)
    expected = [
        (n, len(data), reduce(lambda acc, byte: (acc * BASE + byte) % PRIME, data, 0))
        for n, data in contents
    ]
    assert_rows(fingerprints_df.select("id", "length", "hash"), expected)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab ", k=rng.randint(0, 9))) for _ in range(300)]
    groups = [
        [
            m
            for m, other in enumerate(texts)
            if "".join(split_words(other)) == "".join(split_words(t))
        ]
        for t in texts
    ]
    canonical_ids = [min(group, key=lambda m: (-len(texts[m]), m)) for group in groups]
    marked_df = mark_copies(make_texts_df(spark, texts), prime=3, chunk_bytes=2).drop(
        "text"
    )
    assert_rows(
        marked_df,
        [
            (n, canonical_ids[n], len(groups[n]), canonical_ids[n] == n)
            for n in range(300)
        ],
    )


def test_keeps_longest_text_then_smallest_id_with_nulls_last(spark):
    rows = [
        (1, "ab"),
        (None, "a b"),
        (3, "a\tb"),
        (2, "ab "),
        (2, "ab "),
        (None, "x"),
        (4, None),
        (5, "\n"),
        (1, "é"),
    ]
    expected_marks = (
        [(2, 5, False)] * 3
        + [(2, 5, True)] * 2
        + [(None, 1, True), (5, 2, False), (5, 2, True), (1, 1, True)]
    )
    docs_df = make_df(spark, rows, TEXTS_SCHEMA)
    assert_rows(
        mark_copies(docs_df, chunk_bytes=2),
        [row + marks for row, marks in zip(rows, expected_marks)],
    )
    assert_rows(
        drop_exact_duplicates(docs_df), [(2, "ab "), (None, "x"), (5, "\n"), (1, "é")]
    )


def test_distinguishes_large_texts_that_differ_by_one_byte(spark):
    large_text = generate_text(1, 300_000)
    deduped_df = drop_exact_duplicates(
        make_texts_df(
            spark,
            [large_text + "a", large_text + "b", large_text.replace(" ", "  ") + "a"],
        )
    )
    assert_rows(deduped_df.select("doc_id"), [(1,), (2,)])


def test_tie_break_is_deterministic_for_same_id_and_text(spark):
    docs_df = make_df(
        spark,
        [(1, "a", "y", {"k": 1}), (1, "a", "x", None)],
        f"{TEXTS_SCHEMA}, tag string, more map<string,int>",
    )
    assert drop_exact_duplicates(docs_df).collect() == [(1, "a", "x", None)]
