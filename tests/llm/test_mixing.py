from collections import Counter

import pytest

from eventlake.llm.mixing import DEFAULT_MIX, mix_sources, plan_mix, source_mix
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import generate_text, split_words

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"


def create_corpus_df(spark, words_by_source: dict):
    """Build a DataFrame with enough ten-word documents to reach each source's word count."""
    sources = [
        source
        for source, num_words in words_by_source.items()
        for _ in range(num_words // 10)
    ]
    return make_df(
        spark,
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )


def collect_targets_by_source(plan_df) -> dict:
    return {row.source: row.target for row in plan_df.collect()}


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # "B", "a", "é" and null get weights 3, 1, 2, 3 with a 1500-word budget. "B" hits its cap immediately,
    # and redistributing its excess caps null too. The remaining 800 words are split 1:2.
    plan_df = plan_mix(
        create_corpus_df(spark, {"a": 300, None: 300, "é": 350, "B": 50}), **DEFAULT_MIX
    )
    assert collect_targets_by_source(plan_df) == pytest.approx(
        {"B": 100, None: 600, "a": 800 / 3, "é": 1600 / 3}
    )


def test_named_weights_exclude_unlisted_sources(spark):
    plan_df = plan_mix(
        create_corpus_df(spark, {"a": 100, None: 100, "c": 100}), {"a": 2, None: 1}
    )
    assert {(row.source, row.copies) for row in plan_df.collect()} == {
        ("a", 2),
        (None, 1),
        ("c", 0),
    }


def test_oversized_budget_caps_every_source_at_max_repeats(spark):
    plan_df = plan_mix(
        create_corpus_df(spark, {"a": 100, "b": 30}), [1], budget=9, max_repeats=3
    )
    assert collect_targets_by_source(plan_df) == {"a": 300, "b": 90}


def test_texts_without_words_have_zero_size(spark):
    docs_df = make_df(
        spark, [(1, None, "a"), (2, " \x0b", "a"), (3, "x y\tz", "b")], DOCUMENTS_SCHEMA
    )
    plan_df = plan_mix(docs_df, [1], budget=2).select(
        "size", "source_size", "target", "copies"
    )
    assert_rows(plan_df, [(0, 0, 0.0, 0), (0, 0, 0.0, 0), (2, 2, 4.0, 2)])


def test_sampling_matches_target_rate_and_is_deterministic(spark):
    docs_df = create_corpus_df(spark, {"hot": 40_000, "rare": 10_000})
    mixed_df = mix_sources(docs_df, {"hot": 1, "rare": 1}).select(
        "source", "doc_id", "copy"
    )
    rows = mixed_df.collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"hot": 2500, "rare": 2500}, rel=0.04
    )
    assert {(row.source, row.copy) for row in rows} == {
        ("hot", 0),
        ("rare", 0),
        ("rare", 1),
        ("rare", 2),
    }
    assert_rows(
        mix_sources(docs_df.repartition(5), {"hot": 1, "rare": 1}).select(
            mixed_df.columns
        ),
        rows,
    )
    assert set(
        mix_sources(docs_df, {"hot": 1, "rare": 1}, seed=1)
        .select(mixed_df.columns)
        .collect()
    ) != set(rows)


def test_default_mix_on_sample_corpus(spark, sample):
    rows = source_mix(spark, sample).collect()
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in read_table_rows(sample, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    assert sum(row.taken for row in rows) == pytest.approx(
        1.5 * sum(sizes.values()), rel=0.05
    )
    assert all(row.taken <= 2 * row.size for row in rows)
