"""Polynomial fingerprints that can be computed per chunk and then combined.

The fingerprint of bytes b1..bn is the sum of bi * BASE^(n-i) modulo a prime. For any split into chunks
a and b, hash(a + b) = hash(a) * BASE^len(b) + hash(b) modulo that prime. The chunks of a large text can
therefore be hashed by different tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from eventlake.llm.corpus import KEY, KEY_SCHEMA
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

PRIME = (1 << 61) - 1
BASE = 0x16A09E667F3BCC9

# Powers are split into three limbs so that their dot products with a chunk's bytes are exact in float64.
LIMB_BITS = 21
MAX_CHUNK_BYTES = 1 << (53 - 8 - LIMB_BITS)

Normalizer = Callable[[Column], Column]


def split_into_chunks(
    texts: DataFrame, normalize: Normalizer, chunk_bytes: int
) -> DataFrame:
    """Replace ``text`` with one row per ``chunk`` of its normalised UTF-8 (at least one), indexed by ``place``."""
    normalized = texts.withColumn("text", normalize(col("text")).cast("binary"))
    starts = sequence(lit(1), greatest(F.length("text"), lit(1)), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("text", start, chunk_bytes))
    return normalized.select("*", posexplode(chunks).alias("place", "chunk")).drop(
        "text"
    )


def compute_fingerprints(
    texts: DataFrame, normalize: Normalizer, chunk_bytes: int, prime: int = PRIME
) -> DataFrame:
    """Return each key's normalised ``length`` and ``hash``, original length in ``chars`` and number of ``rows``."""
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES or not 1 < prime <= PRIME:
        raise ValueError(
            f"Chunks may have up to {MAX_CHUNK_BYTES} bytes, and the prime may be up to {PRIME}"
        )
    map_args = (
        partial(_hash_chunks, chunk_bytes, prime),
        f"{KEY_SCHEMA}, chars int, place int, length bigint, hash bigint, shift bigint",
    )
    texts = texts.withColumn("chars", F.length("text"))
    is_large = octet_length("text") > chunk_bytes

    small_texts = split_into_chunks(
        texts.filter(~is_large), normalize, chunk_bytes
    ).mapInArrow(*map_args)
    small_texts = small_texts.groupBy(*KEY, "chars", "length", "hash").agg(
        count("*").alias("rows")
    )

    def merge_fingerprints(acc: Column, chunk: Column) -> Column:
        shifted = acc.hash.cast("decimal(19)") * chunk.shift.cast("decimal(19)")
        return _fingerprint_struct(
            acc.length + chunk.length, (shifted % prime + chunk.hash) % prime
        )

    sorted_chunks = sort_array(collect_set(struct("place", "length", "hash", "shift")))
    large_texts = (
        split_into_chunks(texts.filter(is_large), normalize, chunk_bytes)
        .hint("rebalance", *KEY, "place")
        .mapInArrow(*map_args)
        .groupBy(*KEY, "chars")
        .agg(
            aggregate(
                sorted_chunks, _fingerprint_struct(lit(0), lit(0)), merge_fingerprints
            ).alias("whole"),
            count_if(col("place") == 0).alias("rows"),
        )
    )
    return small_texts.unionByName(large_texts.select(*KEY, "chars", "whole.*", "rows"))


def _fingerprint_struct(length: Column, hash_value: Column) -> Column:
    return struct(
        length.cast("bigint").alias("length"), hash_value.cast("bigint").alias("hash")
    )


def _hash_chunks(
    chunk_bytes: int, prime: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    powers = np.fromiter(
        accumulate(repeat(BASE, chunk_bytes), lambda a, b: a * b % prime, initial=1),
        np.int64,
    )
    limbs = np.array(
        [powers[::-1] >> LIMB_BITS * limb & (1 << LIMB_BITS) - 1 for limb in range(3)],
        np.float64,
    )

    def hash_chunk(chunk: np.ndarray) -> int:
        low, middle, high = map(
            int, limbs[:, len(powers) - len(chunk) :] @ chunk.astype(np.float64)
        )
        return (low + (middle << LIMB_BITS) + (high << 2 * LIMB_BITS)) % prime

    for batch in batches:
        chunks = [
            np.frombuffer(chunk.as_buffer(), np.uint8) for chunk in batch["chunk"]
        ]
        lengths = np.fromiter(map(len, chunks), np.int64)
        result = {
            "length": lengths,
            "hash": np.fromiter(map(hash_chunk, chunks), np.int64),
            "shift": powers[lengths],
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*KEY, "chars", "place")} | result
        )
