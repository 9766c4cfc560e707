"""Split a corpus into shards of roughly equal byte size using sample-based range partitioning.

Records are sorted by text hash, then id hash, which randomizes the corpus order and keeps duplicate
texts adjacent. Keys are sampled with probability proportional to size, and the sample quantiles split
the key space into many small ranges. Oversized ranges are resampled and split again. Each shard is a
contiguous run of ranges.

Only the splitters and per-range totals are collected to the driver: a few values for each of the
``shards * ranges_per_shard`` ranges, regardless of row count.
"""

from collections.abc import Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    crc32,
    floor,
    get,
    greatest,
    left,
    lit,
    lpad,
    octet_length,
    row_number,
    transform,
    when,
    xxhash64,
)

from eventlake.llm.corpus import array_literal, read_corpus, uniform, unique_column_name
from eventlake.storage.scratch import interim_tables

RECORD_OVERHEAD_BYTES = 16
SAMPLES_PER_RANGE = 8
# A range is oversized when it exceeds this multiple of the target size.
MAX_RANGE_SIZE_FACTOR = 2
# Number of hex digits in each half of a sort key (text hash and id hash).
HASH_HEX_DIGITS = 16


def assign_shards(
    docs: DataFrame, shards: int, ranges_per_shard: int = 64, seed: int = 0
) -> DataFrame:
    """Add each row's ``size``, zero-based ``shard``, and consecutive zero-based ``slot`` within the shard.

    Size is the UTF-8 byte length of ``text`` (0 if null) plus 16. A shard deviates from its target size by
    about one range or one record, whichever is larger. Duplicate texts share a shard unless they make a
    range oversized, in which case they are split by id. Each range is sorted by a single task, so keep
    ranges to about a gigabyte.

    Null ids are treated like any other id. Rows with the same id and text get adjacent slots. Texts are
    never split, so a very long one may fill a whole shard. If there are fewer ranges than shards, the
    trailing shards are empty. Empty input yields empty output. Other columns are preserved unless they
    share a name with an added column.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range per shard")
    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES
    docs = docs.withColumns({key_col: _sort_key(seed), "size": size})

    with interim_tables(docs.sparkSession) as interim:
        keys = docs.select(col(key_col).alias("key"), "size").groupBy("key")
        keys = interim(
            keys.agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        )
        ranges = _balance_ranges(keys, shards, ranges_per_shard)

    assignments = list(_pack_ranges(ranges, shards))
    shard_by_range = array_literal([shard for shard, _ in assignments], "int")
    first_slot_by_range = array_literal([slot for _, slot in assignments], "bigint")
    row_offset = row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    return (
        docs.withColumn(
            range_col,
            _range_index(col(key_col), [key_range.least for key_range in ranges]),
        )
        .withColumns(
            {
                "shard": get(shard_by_range, range_col),
                "slot": get(first_slot_by_range, range_col) + row_offset,
            }
        )
        .drop(key_col, range_col)
    )


def write_shards(docs: DataFrame, folder: str, shards: int, **options) -> None:
    """Write a new folder with one Parquet file per ``shard=N`` partition, sorted by slot."""
    sharded = assign_shards(docs, shards, **options)
    sharded.repartitionById(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.parquet(folder, partitionBy="shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 size-balanced shards, with a checksum of its text."""
    docs = read_corpus(spark, data_dir).withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    )
    return assign_shards(docs, 40).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _sort_key(seed: int) -> Column:
    return concat(
        *(
            lpad(F.hex(xxhash64(name, lit(seed))), HASH_HEX_DIGITS, "0")
            for name in ("text", "doc_id")
        )
    )


def _balance_ranges(keys: DataFrame, shards: int, ranges_per_shard: int) -> list[Row]:
    """Starting from one range, split oversized ranges until any that remain hold a single key."""
    ranges = _compute_range_totals(keys, [""])
    shard_size = sum(key_range.size for key_range in ranges) / shards
    for iteration in count():
        # Exclude records that fill a whole shard, as they would inflate the target size for the other ranges.
        splittable_size = sum(
            key_range.size
            for key_range in ranges
            if key_range.size <= shard_size or key_range.least != key_range.greatest
        )
        target_size = splittable_size / (shards * ranges_per_shard)
        widths = [_splitter_width(key_range, target_size) for key_range in ranges]
        if not any(widths):
            return ranges
        starts = [key_range.least for key_range in ranges]
        ranges = _compute_range_totals(
            keys,
            sorted(
                {
                    *starts,
                    *_sample_splitters(keys, starts, widths, target_size, iteration),
                }
            ),
        )


def _splitter_width(key_range: Row, target_size: float) -> int:
    """Return the key prefix length to split this range on: 0 (no split), the text hash, or the full key."""
    if (
        key_range.size <= MAX_RANGE_SIZE_FACTOR * target_size
        or key_range.least == key_range.greatest
    ):
        return 0
    return (
        HASH_HEX_DIGITS
        if key_range.least[:HASH_HEX_DIGITS] != key_range.greatest[:HASH_HEX_DIGITS]
        else 2 * HASH_HEX_DIGITS
    )


def _compute_range_totals(keys: DataFrame, starts: Sequence[str]) -> list[Row]:
    """Collect exact totals for each non-empty range, in key order."""
    totals = keys.groupBy(_range_index(col("key"), starts).alias("range")).agg(
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        F.min("key").alias("least"),
        F.max("key").alias("greatest"),
    )
    return sorted(totals.collect())


def _sample_splitters(
    keys: DataFrame,
    starts: Sequence[str],
    widths: Sequence[int],
    target_size: float,
    seed: int,
) -> Iterator[str]:
    """Yield the sampled keys of oversized ranges where the cumulative weight crosses a multiple of the target."""
    bytes_per_sample = target_size / SAMPLES_PER_RANGE
    sample = (
        keys.filter(uniform("key", lit(seed)) * bytes_per_sample < col("size"))
        .withColumn("range", _range_index(col("key"), starts))
        .withColumn("splitter", left("key", get(array_literal(widths, "int"), "range")))
        .filter(col("splitter") != "")
        .groupBy("range", "splitter")
        .agg(F.sum(greatest("size", lit(bytes_per_sample))).alias("weight"))
        .withColumn(
            "reached",
            F.sum("weight").over(Window.partitionBy("range").orderBy("splitter")),
        )
    )
    crosses_boundary = floor(col("reached") / target_size) > floor(
        (col("reached") - col("weight")) / target_size
    )
    for quantile in (
        sample.filter(crosses_boundary).select("splitter", "weight").collect()
    ):
        yield quantile.splitter
        if quantile.weight > target_size:
            # This sorts after every key prefixed by the splitter, isolating those keys in their own range.
            yield quantile.splitter + "~"


def _range_index(key: Column, starts: Sequence[str]) -> Column:
    """Binary search for the index of the last range start that is less than or equal to the key."""
    boundaries = array_literal(starts, "string")
    steps = lit([1 << bit for bit in range(len(starts).bit_length(), -1, -1)])

    def binary_search(value: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda idx, step: when(
                get(boundaries, idx + step) <= value, idx + step
            ).otherwise(idx),
        )

    # Wrap the key in an array so it is evaluated once rather than at every search step.
    return transform(array(key), binary_search)[0]


def _pack_ranges(ranges: Sequence[Row], shards: int) -> Iterator[tuple[int, int]]:
    """Yield each range's shard and first slot, closing each shard nearest an equal share of the remaining bytes."""
    shard = 0
    shard_bytes = 0
    slot = 0
    remaining_bytes = sum(key_range.size for key_range in ranges)
    for idx, key_range in enumerate(ranges):
        remaining_shards = shards - shard
        is_full = (
            shard_bytes + key_range.size / 2 > remaining_bytes / remaining_shards
            or len(ranges) - idx < remaining_shards
        )
        if shard_bytes and is_full and remaining_shards > 1:
            shard, shard_bytes, slot, remaining_bytes = (
                shard + 1,
                0,
                0,
                remaining_bytes - shard_bytes,
            )
        yield shard, slot
        shard_bytes = shard_bytes + key_range.size
        slot = slot + key_range.rows
