import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from eventlake.llm import kneser_ney
from eventlake.llm.kneser_ney import (
    UNIFORM_PROBABILITY,
    compute_cross_entropies,
    fit_models,
)
from eventlake.llm.language_id import (
    document_languages,
    drop_rejected,
    fit_identifier,
    identify_languages,
)
from tests.helpers import assert_rows, make_df, read_table_rows
from tests.llm.corpora import generate_text, make_texts_df, write_corpus

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (language, generate_text(n, 5 + n, language))
        for language in ("ka", "sh", "el")
        for n in range(100)
    ]
    return fit_identifier(make_df(spark, rows, LABELLED_SCHEMA), texts_per_language=60)


def trigrams(text: str) -> list[str]:
    padded = f"^^ {text} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def reference_kneser_ney_probability(ngram: str, counts: Counter) -> float:
    """Compute the textbook interpolated Kneser-Ney probability. ``counts`` must hold n-grams of the same order."""
    if not ngram:
        return UNIFORM_PROBABILITY
    lower_order_prob = reference_kneser_ney_probability(
        ngram[1:], Counter(other[1:] for other in counts)
    )
    n1, n2 = (
        1 + sum(count == frequency for count in counts.values()) for frequency in (1, 2)
    )
    discount = n1 / (n1 + 2 * n2)
    context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_cross_entropy_matches_reference_for_any_block_size(spark, monkeypatch):
    train_texts = [
        [generate_text(1, 40), generate_text(2, 9)],
        [generate_text(3, 30, "ru")],
    ]
    rows = [
        (language, text) for language, texts in enumerate(train_texts) for text in texts
    ]
    models = fit_models(make_df(spark, rows, "language int, text string"), 2, 3, 10_000)
    counts_by_language = [
        Counter(ngram for text in texts for ngram in trigrams(text))
        for texts in train_texts
    ]
    eval_texts = [generate_text(4, 12), generate_text(5, 7, "ru"), "q", "kato даxyz"]
    expected = [
        [
            -sum(
                math.log2(reference_kneser_ney_probability(ngram, counts))
                for ngram in trigrams(text)
            )
            / (len(text) + 2)
            for counts in counts_by_language
        ]
        for text in eval_texts
    ]

    entropies, _ = compute_cross_entropies(
        models, pa.array([text.upper().replace(" ", ", 12\n") for text in eval_texts])
    )
    assert entropies.tolist() == [pytest.approx(row, rel=1e-5) for row in expected]
    monkeypatch.setattr(kneser_ney, "BLOCK_CHARS", 7)
    assert (compute_cross_entropies(models, pa.array(eval_texts))[0] == entropies).all()


def test_held_out_accuracy(spark, sample):
    docs = {doc["doc_id"]: doc for doc in read_table_rows(sample, "documents")}
    rows = document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in docs
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == docs[row.doc_id]["lang"] for row in held_out
    ) >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(40)]
    docs = [
        (
            n,
            generate_text(n, 30, "ru" if held_out else "ka"),
            "ru" if held_out else "ka",
        )
        for n, held_out in enumerate(held_out_mask)
    ]
    rows = document_languages(spark, write_corpus(tmp_path, documents=docs)).collect()
    assert {row.lang_pred for row in rows} == {"ka"}
    assert all(row.rejected for row in rows if row.held_out)


def test_rejects_only_unknown_languages(spark, identifier):
    known_texts = [
        generate_text(n, n % 90 + 1, language)
        for language in ("ka", "sh", "el")
        for n in range(1000, 1100)
    ]
    known_texts += [
        generate_text(7, 700_000),
        f"{generate_text(8, 90)} {generate_text(9, 10, 'sh')}",
    ]
    unknown_texts = [
        generate_text(1, 20, "ru"),
        "the quick brown fox jumps over the lazy dog",
        "这是为测试编造的句子",
    ]
    accepted_df = drop_rejected(
        make_texts_df(spark, known_texts + unknown_texts), identifier
    )
    assert_rows(accepted_df.select("doc_id"), [(n,) for n in range(len(known_texts))])


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions_df = identify_languages(
        make_texts_df(spark, [None, "", " 12 ?! ́"]), identifier
    )
    assert_rows(predictions_df.drop("doc_id", "text"), [("und", 0.0, None, True)] * 3)


def test_empty_training_set_rejects_only_texts_without_letters(spark):
    docs_df = make_df(
        spark, [(None, "kato"), ("ka", "12"), ("ka", None)], LABELLED_SCHEMA
    )
    predictions_df = identify_languages(docs_df, fit_identifier(docs_df)).select(
        "lang_pred", "rejected"
    )
    assert_rows(predictions_df, [("und", False), ("und", True), ("und", True)])


def test_ties_resolve_to_first_language_in_sort_order(spark):
    docs_df = make_df(spark, [("b", "kato"), ("B", "kato")], LABELLED_SCHEMA)
    assert_rows(
        identify_languages(docs_df, fit_identifier(docs_df)).select(
            "lang_pred", "score"
        ),
        [("B", 0.5)] * 2,
    )


def test_raises_when_models_exceed_max_entries(spark):
    with pytest.raises(ValueError, match="n-grams"):
        fit_identifier(
            make_df(spark, [("ka", generate_text(1, 50))], LABELLED_SCHEMA),
            max_entries=10,
        )
