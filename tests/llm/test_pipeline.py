from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from eventlake.llm.sentence_pieces import decode, load_vocabulary
from eventlake.storage.scratch import materialize
from tests.helpers import make_df, read_table_rows
from tests.llm.corpora import SCHEMAS, apply_random_edits, generate_text

DOCUMENTS_SCHEMA = SCHEMAS["documents"]


def test_each_stage_takes_effect_without_altering_clean_documents(spark):
    texts = {n: generate_text(n, 150, "ka" if n % 2 else "sh") for n in range(60)}
    clean_rows = [
        (n, text, "ka" if n % 2 else "sh", "abc"[n % 3], len(text))
        for n, text in texts.items()
    ]
    bad_texts = [
        generate_text(1, 99, "ru"),
        "1234",
        texts[1].replace(" ", ""),
        apply_random_edits(texts[3], 1, 1),
    ]
    docs_df = make_df(
        spark,
        clean_rows
        + [(100 + n, text, None, "a", 0) for n, text in enumerate(bad_texts)],
        DOCUMENTS_SCHEMA,
    )

    input_dtypes = docs_df.dtypes
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    assert [set(ids) ^ set(texts) for ids in id_counts_by_stage[:3]] == [
        {102, 103},
        {103},
        set(),
    ]
    # Equal-sized sources weighted 3, 1 and 2: the first hits its cap, and the others are sampled at 5/6 and 5/3.
    assert [
        {id_counts_by_stage[3][n] for n in range(source, 60, 3)} for source in range(3)
    ] == [{2}, {0, 1}, {1, 2}]
    assert id_counts_by_stage[4] == id_counts_by_stage[3]
    assert all(
        row.decoded == texts[row.doc_id]
        for row in decode(docs_df, load_vocabulary()).collect()
    )


def test_pipeline_handles_edge_case_corpus(spark, odd_corpus):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(odd_corpus, "documents")
    }
    rows = decode(
        corpus_pipeline.run_pipeline(spark, odd_corpus), load_vocabulary()
    ).collect()
    assert len(rows) > 60 and all(
        row.round_trip and row.decoded == texts[row.doc_id] for row in rows
    )
    assert not {row.doc_id for row in rows} & {0, 1, 2, 3, 5, 6, 7, 9}


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "name, rows_left",
    [
        ("language_id", 6),
        ("exact_dedup", 2),
        ("near_dedup", 4),
        ("source_mixing", None),
        ("sentence_pieces", 9),
    ],
)
def test_stage_handles_nulls_duplicates_and_column_name_collisions(
    spark, name, rows_left
):
    full_row = (1, generate_text(1, 30), "ka", "a", 5)
    rows_with_null = [(*full_row[:i], None, *full_row[i + 1 :]) for i in range(5)]
    extra_columns = "id tag row size copy copies kept rejected target component_id _key _place".split()
    docs_df = make_df(
        spark,
        [full_row, full_row, *rows_with_null, (None,) * 5, (2, "", "ka", "a", 0)],
        DOCUMENTS_SCHEMA,
    )
    rows = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, docs_df.withColumns({n: lit(n) for n in extra_columns}), ""
    ).collect()
    assert rows and len(rows) == (rows_left or len(rows))
    assert all(row[column] == column for row in rows for column in extra_columns)
