import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from eventlake.llm import similarity_sketch
from eventlake.llm.arrays import mix64
from eventlake.llm.meetings import SimilarityLinker
from eventlake.llm.near_dedup import drop_near_duplicates, mark_near_copies
from eventlake.llm.similarity_sketch import (
    EMPTY_BIN,
    hash_bands,
    count_shared_shingles,
    build_shingle_sets,
    compute_sketches,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import (
    TEXTS_SCHEMA,
    apply_random_edits,
    find_near_duplicate_components,
    generate_text,
    get_shingles,
    make_texts_df,
)


@pytest.mark.parametrize("union", [5, 50, 1000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    num_pairs, subset_size = 500, union * 4 // 5
    elements = mix64(np.arange(num_pairs * union, dtype=np.uint64)).reshape(
        num_pairs, union
    )
    full_sketches = compute_sketches(elements.ravel(), np.full(num_pairs, union), 200)
    subset_sketches = compute_sketches(
        elements[:, :subset_size].ravel(), np.full(num_pairs, subset_size), 200
    )
    similarity = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches != EMPTY_BIN).all()
    assert (
        similarity.mean() == pytest.approx(0.8, abs=0.005) and similarity.std() < 0.032
    )
    assert (
        (hash_bands(full_sketches, 40) == hash_bands(subset_sketches, 40))
        .any(axis=1)
        .all()
    )


def test_shared_shingle_counts_accumulate_across_chunks(monkeypatch):
    monkeypatch.setattr(similarity_sketch, "MATRIX_CELLS", 50)
    texts = [apply_random_edits(generate_text(1, 90), n, n) for n in range(6)]
    shared_counts = count_shared_shingles(
        *build_shingle_sets(pa.array(texts), 3), np.array([0])
    )
    assert shared_counts[0, 1:].tolist() == [
        len(get_shingles(texts[0], 3) & get_shingles(text, 3)) for text in texts[1:]
    ]


@pytest.mark.parametrize("block_nodes", [4, 512])
def test_matches_brute_force_near_threshold(spark, block_nodes):
    words = generate_text(1, 900).split()
    passage = generate_text(2, 100)
    texts = [apply_random_edits(generate_text(3, 150), n, n % 6) for n in range(90)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 400, 9)]
    texts += [f"{passage} {generate_text(n, 5 + n % 40)}" for n in range(100, 180)]
    texts += [
        apply_random_edits(generate_text(n // 3, 60), n, n % 3) for n in range(600, 690)
    ]
    random.Random(0).shuffle(texts)
    components = find_near_duplicate_components(texts, 5)
    assert 50 < len(set(components)) < 200
    expected = [
        (n, len(get_shingles(texts[n], 5)), min_id, n == min_id)
        for n, min_id in enumerate(components)
    ]
    assert_rows(
        mark_near_copies(make_texts_df(spark, texts), block_nodes=block_nodes).drop(
            "text"
        ),
        expected,
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = ["a b c d", "A B C D e", "p q r", "p q r s", "É", "é", None, None, " "]
    marked = (
        mark_near_copies(make_texts_df(spark, texts), shingle_words=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in marked] == [0, 0, 2, 3, 4, 5, 6, 7, 8]
    assert [row.n_shingles for row in marked] == [4, 5, 3, 4, 1, 1, 0, 0, 0]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (None, "c"),
        (8, ""),
        (8, None),
        (3, long_text),
        (2, apply_random_edits(long_text, 1, 50)),
    ]
    assert_rows(
        drop_near_duplicates(make_df(spark, rows, TEXTS_SCHEMA)),
        [rows[1], *rows[3:6], rows[7]],
    )


def test_separates_large_clusters_sharing_buckets_without_all_pairs_comparison(
    spark, monkeypatch
):
    words = generate_text(1, 240).split()
    all_pairs_row_counts = []
    original_compare = SimilarityLinker._hold

    def count_and_compare(linker, candidates_df, all_pairs):
        all_pairs_row_counts.append(candidates_df.filter(lit(all_pairs)).count())
        return original_compare(linker, candidates_df, all_pairs)

    monkeypatch.setattr(SimilarityLinker, "_hold", count_and_compare)
    texts = [
        apply_random_edits(" ".join(words[n % 2 * 40 :][:200]), n, 1)
        for n in range(600)
    ]
    marked_df = mark_near_copies(make_texts_df(spark, texts), block_nodes=16)
    assert_rows(
        marked_df.select("doc_id", "component_id"), [(n, n % 2) for n in range(600)]
    )
    assert len(all_pairs_row_counts) > 1 and sum(all_pairs_row_counts) == 0
