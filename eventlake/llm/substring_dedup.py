"""Substring deduplication: find repeated passages using recompression and remove them.

Identical word windows share a high-level symbol, their anchor (see ``recompression``). Candidates are
then narrowed down in three counting stages, each using map-side partial aggregation:

1. If an anchor occurs once, all its windows are unique. This rules out most of a corpus, using about
   one row per twelve words.
2. If a run of windows occurs more than once with the same anchor and words, the whole run is a duplicate.
3. If different runs share an anchor, as at the ends of a copied passage, one copy of each is expanded
   and its windows are counted individually.

Runs and windows are compared on 128 bits: the anchor hash and their own content hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    sha2,
    struct,
)

from eventlake.llm.arrays import (
    lengths_to_offsets,
    hash_words,
    concat_ranges,
    slice_by_size,
    make_span_hasher,
    split_words,
    slice_text_batches,
)
from eventlake.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    join_results,
    document_key,
    select_keyed_texts,
    read_corpus,
    with_struct_fields,
)
from eventlake.llm.recompression import anchor_windows
from eventlake.operators.lookup import lookup, semi_join
from eventlake.storage.scratch import interim_tables, materialize
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept_text string"


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Add ``kept_text``: the words not covered by any duplicate window, joined by single spaces.

    A window is ``window`` consecutive words of one text. It is a duplicate if the same word sequence occurs
    anywhere else in the input, including in the same text, and all its occurrences are removed. ``n_words``
    and ``n_removed`` are word counts, and ``removed`` lists the removed spans as zero-based, end-exclusive
    word positions.

    Null or empty text has no words, and text shorter than a window keeps all its words. Texts are never
    truncated. Ids may be null or non-unique; rows with the same id and text count as duplicates of each
    other. Empty input yields empty output. Other columns are preserved unless they share a name with an
    added column.
    """
    if window < 1:
        raise ValueError("A window has at least one word")

    @arrow_udf(RESULT_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, marks in batches:
            for rows in slice_by_size(pc.binary_length(texts)):
                yield _remove_marked_spans(texts[rows], marks[rows], window)

    marked = join_results(
        docs,
        document_key(),
        _mark_repeats(select_keyed_texts(docs), window).toDF(*KEY, "removed"),
    )
    return with_struct_fields(marked, remove_spans_udf("text", "removed"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of 35 words or more, and hash the remaining text."""
    deduplicated = remove_repeats(read_corpus(spark, data_dir), window=35)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def _mark_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Return ``marks`` per key: +1 for window runs with a shared anchor, -1 for unique windows within them."""
    location_cols = [*KEY, "first", "windows"]
    with interim_tables(texts.sparkSession) as interim:
        schema = (
            f"{KEY_SCHEMA}, anchor bigint, content bigint, first bigint, windows bigint"
        )
        runs = interim(texts.mapInArrow(partial(_find_window_runs, window), schema))
        candidate_runs = interim(_filter_shared_anchors(runs))

        # Any occurrence can represent a run, and Spark takes all the any_value results from the same row.
        distinct_runs = candidate_runs.groupBy("anchor", "content").agg(
            count("*").alias("copies"), *map(_any_value, location_cols)
        )
        ambiguous_runs = _filter_shared_anchors(interim(distinct_runs)).groupBy(*KEY)
        ambiguous_runs = ambiguous_runs.agg(
            collect_list(struct("anchor", "first", "windows", "copies")).alias(
                "stretches"
            )
        )
        unique_windows = (
            lookup(texts, ambiguous_runs, KEY, "inner", nulls_match=True)
            .mapInArrow(
                partial(_expand_window_runs, window), f"{schema}, copies bigint"
            )
            .groupBy("anchor", "content")
            .agg(F.sum("copies").alias("copies"), *map(_any_value, location_cols))
            .filter(col("copies") == 1)
        )

        marks = candidate_runs.select(*location_cols, lit(1).alias("sign")).union(
            unique_windows.select(*location_cols, lit(-1))
        )
        return materialize(
            marks.groupBy(*KEY).agg(
                collect_set(struct("first", "windows", "sign")).alias("marks")
            )
        )


def _filter_shared_anchors(runs: DataFrame) -> DataFrame:
    return semi_join(
        runs, runs.groupBy("anchor").count().filter(col("count") > 1), ["anchor"]
    )


def _any_value(name: str) -> Column:
    return any_value(name).alias(name)


def _find_window_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, offsets = split_words(batch["text"])
        yield _to_keyed_batch(
            batch,
            offsets,
            **anchor_windows(hash_words(words), offsets, window)._asdict(),
        )


def _expand_window_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, offsets = split_words(batch["text"])
        text_indices, (anchor, first_word, n_windows, n_copies) = _flatten_struct_lists(
            batch["stretches"]
        )
        starts = concat_ranges(offsets[text_indices] + first_word, n_windows)
        yield _to_keyed_batch(
            batch,
            offsets,
            anchor=np.repeat(anchor, n_windows),
            content=make_span_hasher(hash_words(words))(starts, starts + window),
            first=starts,
            windows=np.ones_like(starts),
            copies=np.repeat(n_copies, n_windows),
        )


def _to_keyed_batch(
    batch: pa.RecordBatch, offsets: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Key each row by the text containing its ``first`` word, and make ``first`` relative to that text."""
    text_indices = np.searchsorted(offsets, columns["first"], "right") - 1
    columns["first"] = columns["first"] - offsets[text_indices]
    key_columns = {name: batch[name].take(text_indices) for name in KEY}
    return pa.record_batch(
        key_columns | {name: values.view(np.int64) for name, values in columns.items()}
    )


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten lists of structs into each struct's parent row index and one array per field."""
    parent_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0)
    )
    return parent_indices, [field.to_numpy() for field in lists.flatten().flatten()]


def _remove_marked_spans(
    texts: pa.Array, marks: pa.Array, window: int
) -> pa.StructArray:
    words, offsets = split_words(texts)
    text_indices, (first_word, n_windows, sign) = _flatten_struct_lists(marks)
    duplicate_starts = np.flatnonzero(
        _weighted_coverage(
            len(words), offsets[text_indices] + first_word, n_windows, sign
        )
        > 0
    )
    is_removed = _weighted_coverage(len(words), duplicate_starts, window) > 0

    kept_offsets = lengths_to_offsets(~is_removed)[offsets]
    kept_words = pa.LargeListArray.from_arrays(kept_offsets, words.filter(~is_removed))

    continues_span = np.zeros(len(words) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[offsets] = False
    starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.record_batch(
        {"start": starts - text_starts, "end": ends - text_starts}
    ).to_struct_array()

    result = {
        "n_words": np.diff(offsets),
        "n_removed": np.diff(offsets - kept_offsets),
        "removed": pa.ListArray.from_arrays(span_offsets, spans),
        "kept_text": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
    }
    return pa.record_batch(result).to_struct_array()


def _weighted_coverage(
    size: int,
    starts: np.ndarray,
    lengths: np.ndarray | int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the total weight of the ranges covering each position."""
    deltas = np.bincount(starts, weights, size + 1) - np.bincount(
        starts + lengths, weights, size + 1
    )
    return np.cumsum(deltas[:size])
