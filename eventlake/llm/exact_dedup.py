"""Exact deduplication using polynomial fingerprints, verified byte by byte.

Only texts with the same fingerprint are compared. For each chunk position in a group, a min/max aggregate
with map-side partial aggregation checks whether all chunks are equal. This avoids collecting a large text
or a large group in one task, and hash collisions never merge distinct texts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    replace,
    sha2,
    sort_array,
    struct,
)

from eventlake.llm.corpus import (
    KEY,
    WHITESPACE,
    join_results,
    document_key,
    select_one_per_key,
    select_keyed_texts,
    read_corpus,
)
from eventlake.llm.fingerprints import (
    PRIME,
    Normalizer,
    split_into_chunks,
    compute_fingerprints,
)
from eventlake.operators.lookup import lookup, semi_join
from eventlake.storage.scratch import interim_tables, materialize

FINGERPRINT_KEY = ["length", "hash"]
CHUNK_KEY = [*FINGERPRINT_KEY, "place"]


def without_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def mark_copies(docs: DataFrame, **options) -> DataFrame:
    """Add ``keep_id`` (the canonical id of the row's duplicate group), ``group_size`` and a ``kept`` flag.

    Texts are duplicates if they are equal after ``normalize``, which removes ASCII whitespace by default.
    The text with the most code points is canonical, with ties broken by lowest id, nulls last. Texts larger
    than ``chunk_bytes`` are hashed in parallel chunks; neither that option nor ``prime`` affects the result.

    Null text is treated as empty. Rows with the same id and text are each counted and get the same result.
    Empty input gives empty output. Existing columns are preserved unless an added column has the same name.
    """
    return join_results(docs, document_key(), _compute_dedup_decisions(docs, **options))


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that ``mark_copies`` keeps, unchanged and deduplicated by id and text."""
    return select_one_per_key(
        docs, _compute_dedup_decisions(docs, **options).filter("kept")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    digest = sha2(without_whitespace(coalesce("text", lit(""))), 256)
    marked = mark_copies(read_corpus(spark, data_dir).withColumn("text_sha256", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _compute_dedup_decisions(
    docs: DataFrame,
    normalize: Normalizer = without_whitespace,
    chunk_bytes: int = 1 << 16,
    prime: int = PRIME,
) -> DataFrame:
    texts = select_keyed_texts(docs)
    with interim_tables(docs.sparkSession) as interim:
        fingerprints = interim(
            compute_fingerprints(texts, normalize, chunk_bytes, prime)
        )
        duplicate_keys = (
            fingerprints.groupBy(*FINGERPRINT_KEY).count().filter(col("count") > 1)
        )
        candidates = semi_join(
            fingerprints.select(*KEY, *FINGERPRINT_KEY), duplicate_keys, FINGERPRINT_KEY
        )
        chunks = interim(
            split_into_chunks(
                lookup(texts, candidates, KEY, "inner", nulls_match=True),
                normalize,
                chunk_bytes,
            )
        )

        compared = chunks.groupBy(*CHUNK_KEY).agg(
            (F.min("chunk") != F.max("chunk")).alias("differ")
        )
        mismatches = interim(compared.filter("differ"))
        if mismatches.isEmpty():
            return materialize(_select_canonical(fingerprints, FINGERPRINT_KEY))
        variants = _resolve_hash_collisions(semi_join(chunks, mismatches, CHUNK_KEY))
        return materialize(
            _select_canonical(
                interim(lookup(fingerprints, variants, KEY, nulls_match=True)),
                [*FINGERPRINT_KEY, "variant"],
            )
        )


def _resolve_hash_collisions(mismatched_chunks: DataFrame) -> DataFrame:
    """Give colliding texts a ``variant``: per mismatched position, the minimum document key with the same chunk."""
    representatives = mismatched_chunks.groupBy(*CHUNK_KEY, "chunk").agg(
        F.min(struct(*KEY)).alias("owner")
    )
    labelled = lookup(mismatched_chunks, representatives, [*CHUNK_KEY, "chunk"])
    return labelled.groupBy(*KEY).agg(
        sort_array(collect_set(struct("place", "owner"))).alias("variant")
    )


def _select_canonical(fingerprints: DataFrame, group_key: list[str]) -> DataFrame:
    sort_key = struct(
        (-col("chars")).alias("shortness"), isnull("id").alias("no_id"), *KEY
    )
    groups = fingerprints.groupBy(*group_key).agg(
        F.min(sort_key).alias("best"), F.sum("rows").alias("group_size")
    )
    return lookup(fingerprints, groups, group_key, nulls_match=True).select(
        *KEY,
        col("best.id").alias("keep_id"),
        "group_size",
        (col("best") == sort_key).alias("kept")
    )
