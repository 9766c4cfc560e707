"""Tests common to all operators: SQL parity, empty tables, pass-through columns and query plans."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from eventlake.llm import (
    embedding_dedup,
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_dedup,
    sentence_pieces,
    sharding,
    substring_dedup,
    warc,
)
from eventlake.llm.corpus import quoted
from eventlake.plain_sql import build_query
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import SCHEMAS, generate_text

QUERIES_WITH_SQL = [
    substring_dedup.repeated_passages,
    exact_dedup.exact_copies,
    warc.archived_pages,
    embedding_dedup.near_vectors,
    near_dedup.near_copies,
]
QUERIES_WITHOUT_PYTHON_UDFS = [
    sharding.document_shards,
    mixing.source_mix,
    licenses.license_scan,
]
QUERIES = [
    *QUERIES_WITH_SQL,
    *QUERIES_WITHOUT_PYTHON_UDFS,
    language_id.document_languages,
    sentence_pieces.document_pieces,
]

# Operators, keyed by one of the columns each adds.
OPERATORS = {
    "slot": lambda df: sharding.assign_shards(df, 3),
    "kept_text": lambda df: substring_dedup.remove_repeats(df, 5),
    "group_size": exact_dedup.mark_copies,
    "copies": lambda df: mixing.plan_mix(df, [1, 2]),
    "pieces": lambda df: sentence_pieces.encode(df, sentence_pieces.load_vocabulary()),
    "licenses": licenses.scan_licenses,
    "lang_pred": lambda df: language_id.identify_languages(
        df, language_id.fit_identifier(df)
    ),
    "n_links": embedding_dedup.mark_near_vectors,
    "n_shingles": near_dedup.mark_near_copies,
}
INTERNAL_COLUMN_NAMES = "id TAG _id _tag _table__id _key _range _result _matched _source _vector key node count a.b c`d".split()


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as db:
        for table in SCHEMAS:
            db.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        expected = pa.table(db.sql(build_query(query.__name__)))
    result = query(spark, data_dir).toArrow()
    assert [(field.name, field.type) for field in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(result, expected)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", QUERIES_WITHOUT_PYTHON_UDFS)
def test_plan_has_only_built_in_functions(spark, odd_corpus, query, capsys):
    query(spark, odd_corpus).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("added", OPERATORS)
def test_operator_preserves_rows_with_nulls_duplicates_and_column_name_collisions(
    spark, added
):
    full_row = (1, generate_text(1, 30), "ka", "a", 1, [1.0, 2.0], 1)
    rows_with_null = [
        (*full_row[:i], None, *full_row[i + 1 :]) for i in range(len(full_row))
    ]
    schema = f"doc_id bigint, text string, lang string, source string, {SCHEMAS['embeddings']}"
    input_df = make_df(
        spark, [full_row, full_row, *rows_with_null, (None,) * len(full_row)], schema
    )
    input_df = input_df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})

    result_df = OPERATORS[added](input_df.withColumn(added, lit("stale")))
    assert result_df.columns.count(added) == 1
    assert "stale" not in result_df.toArrow()[added].to_pylist()
    assert_rows(result_df.select(*map(quoted, input_df.columns)), input_df.toArrow())
