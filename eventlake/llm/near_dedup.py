"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Texts with identical shingle sets collapse into one node. Nodes whose sketches match in a band share a
bucket and become candidates. The ``meetings`` module verifies candidates against their full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    mode,
    monotonically_increasing_id,
    nullif,
    struct,
)

from eventlake.llm.arrays import lengths_to_offsets, mix64, slice_text_batches
from eventlake.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    WHITESPACE,
    join_results,
    document_key,
    select_one_per_key,
    select_keyed_texts,
    read_corpus,
)
from eventlake.llm.meetings import BLOCK_NODES, SimilarityLinker, with_component
from eventlake.llm.similarity_sketch import (
    hash_bands,
    build_shingle_sets,
    compute_sketches,
)
from eventlake.operators.lookup import lookup, semi_join
from eventlake.storage.scratch import interim_tables, materialize
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# A shingle set is identified by its size and a 128-bit hash of all its shingles.
SHINGLE_SET_KEY = ["size", "digest", "check"]


def mark_near_copies(docs: DataFrame, **options) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept`` (true for that document).

    Texts are linked if their shingle sets have a Jaccard similarity of at least ``threshold`` (default 0.8).
    Shingles are ``shingle_words`` (5) words long, with ASCII letters lowercased. There are no false positives.
    With ``bands`` (40) bands of ``band_rows`` (5) bins, a pair with similarity s is missed with a probability
    of about (1 - s^5)^40, or 1e-7 at 0.8.

    A text shorter than ``shingle_words`` forms a single shingle. Null texts and texts without words are never
    linked. Texts are never truncated. Null ids sort last, and if different texts share the minimum id, only one
    is kept. Rows with the same id and text get the same result. Empty input produces empty output. Existing
    columns are preserved unless they share a name with an output column.
    """
    defaults = {
        "n_shingles": lit(0),
        "component_id": col("doc_id").cast("bigint"),
        "kept": lit(True),
    }
    marked = join_results(
        docs, document_key(), _compute_dedup_decisions(docs, **options)
    )
    return marked.withColumns(
        {name: coalesce(name, value) for name, value in defaults.items()}
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one unmodified row per ``mark_near_copies`` component, plus all rows with null or blank text."""
    blank_docs = docs.filter(~coalesce("text", lit("")).rlike(f"[^{WHITESPACE}]"))
    return select_one_per_key(
        docs, _compute_dedup_decisions(docs, **options).filter("kept")
    ).union(blank_docs)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.8 over four-word shingles."""
    marked = mark_near_copies(read_corpus(spark, data_dir), shingle_words=4)
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def _compute_dedup_decisions(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 40,
    band_rows: int = 5,
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    if not 0 < threshold <= 1 or min(shingle_words, bands, band_rows) < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and all sizes at least 1"
        )
    texts = select_keyed_texts(docs)
    min_similarity = Fraction(threshold).limit_denominator()
    sort_key = struct(isnull("id").alias("no_id"), *KEY)

    with interim_tables(docs.sparkSession) as interim:
        schema = f"{KEY_SCHEMA}, size bigint, digest bigint, check bigint, buckets array<bigint>"
        sketches = interim(
            texts.mapInArrow(
                partial(_sketch_texts, shingle_words, bands, band_rows), schema
            )
        )
        shingle_sets = sketches.groupBy(*SHINGLE_SET_KEY).agg(
            F.min(sort_key).alias("first"), any_value("buckets").alias("buckets")
        )
        shingle_sets = interim(
            shingle_sets.withColumn("node", monotonically_increasing_id())
        )

        candidate_keys = lookup(
            shingle_sets.select("first.*", "node", "size"),
            _find_shared_buckets(shingle_sets),
            ["node"],
            "inner",
        )
        candidates = interim(
            lookup(texts, candidate_keys, KEY, "inner", nulls_match=True)
            .drop(*KEY)
            .dropDuplicates(["node"])
        )
        components = SimilarityLinker(
            candidates, shingle_words, min_similarity, interim, block_nodes
        ).components()

        labelled_sets = with_component(shingle_sets.drop("buckets"), components)
        representatives = labelled_sets.groupBy("component").agg(
            F.min("first").alias("best")
        )
        set_representatives = lookup(
            labelled_sets, representatives, ["component"]
        ).select(*SHINGLE_SET_KEY, "best")
        decisions = lookup(
            sketches.select(*KEY, *SHINGLE_SET_KEY).distinct(),
            set_representatives,
            SHINGLE_SET_KEY,
        )
        output_columns = {
            "n_shingles": col("size"),
            "component_id": col("best.id"),
            "kept": col("best") == sort_key,
        }
        return materialize(
            decisions.withColumns(output_columns).select(*KEY, *output_columns)
        )


def _find_shared_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return nodes that share ``buckets``, each with a ``leader``: the other node most often the bucket minimum."""
    node_buckets = shingle_sets.select("node", explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("least"), count("*").alias("nodes")
    )
    leader = mode(nullif("least", "node"), deterministic=True).alias("leader")
    members = lookup(
        node_buckets, bucket_stats.filter(col("nodes") > 1), ["bucket"], "inner"
    )
    return members.groupBy("node").agg(collect_list("bucket").alias("buckets"), leader)


def _sketch_texts(
    width: int, bands: int, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles, sizes = build_shingle_sets(batch["text"], width)
        keys, sizes = batch.select(KEY).filter(sizes > 0), sizes[sizes > 0]
        digests = (
            np.add.reduceat(
                mix64(shingles, -seed), lengths_to_offsets(sizes)[:-1]
            ).view(np.int64)
            for seed in (1, 2)
        )
        buckets = hash_bands(compute_sketches(shingles, sizes, bands * rows), bands)
        buckets = pa.ListArray.from_arrays(
            np.arange(len(sizes) + 1) * bands, buckets.ravel()
        )
        yield pa.record_batch(
            [*keys.columns, sizes, *digests, buckets],
            [*KEY, *SHINGLE_SET_KEY, "buckets"],
        )
