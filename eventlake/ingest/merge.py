"""Upsert crawl results into the manifest.

An observation of a new file is inserted as pending. An existing file is reset to pending when an
observation differs from its row in *both* size and modified time, with the row's date treated as
midnight. If several qualify, the most recently modified is used, with ties broken by largest size.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from eventlake.functions.timestamps import timestamp_ntz_literal
from eventlake.ingest.manifest import COLUMNS, FILE_KEY, TABLE, Manifest
from eventlake.operators.lookup import BROADCAST_ROWS, lookup, semi_join, anti_join
from eventlake.operators.ranking import top_per_group
from eventlake.sources.archive import read_table
from eventlake.storage.scratch import checkpoint, checkpoint_and_measure, work_folder
from eventlake.storage.store import Draft, Store

CONFLICTS = "merge_conflicts"

# Maximum number of crawls merged at a time. Bounds the size of the array joined to each manifest row.
CRAWLS_PER_STEP = 500


def get_latest_crawl(discovered: DataFrame) -> DataFrame:
    return discovered.filter(
        col("crawled_at") == discovered.select(F.max("crawled_at")).scalar()
    )


def merge(
    manifest: DataFrame, observations: DataFrame, new_files: DataFrame | None = None
) -> DataFrame:
    """Upsert observations into the manifest in ``crawled_at`` order, using one join for all crawls.

    Adds ``inserted``, ``updates`` (the number of crawls that updated the row, plus any existing
    count) and ``contested`` (multiple observations from one crawl qualified to update it).

    Passing ``new_files``, the observations with no match in the manifest, saves a manifest scan.
    """
    observations = observations.withColumnRenamed("source", "source_name")
    if new_files is None:
        new_files = anti_join(
            observations, manifest.select(*FILE_KEY).distinct(), FILE_KEY
        )
    new_files = new_files.withColumnRenamed("source", "source_name").select(
        *FILE_KEY,
        "url",
        "size_bytes",
        col("modified").cast("date").alias("last_modified"),
        col("crawled_at").alias("date_discovered"),
        lit(False).alias("downloaded"),
        lit(0).cast("bigint").alias("updates"),
        col("crawled_at").alias("inserted_by"),
    )
    joined = lookup(
        manifest.unionByName(new_files, allowMissingColumns=True),
        _group_crawls_by_file(observations),
        FILE_KEY,
    )

    # Only the first crawl to observe a file inserts it; later crawls may update it.
    is_inserted = col("inserted_by").isNotNull()
    first_seen = get("crawls", 0)["crawled_at"]
    joined = joined.filter(coalesce(col("inserted_by") == first_seen, lit(True)))
    crawls = F.slice("crawls", is_inserted.cast("int") + 1, F.size("crawls"))

    initial_state = _make_merge_state(
        col("last_modified"), col("size_bytes"), lit(0), lit(False)
    )
    final_state = coalesce(
        aggregate(crawls, initial_state, _apply_crawl), initial_state
    )
    changes = {
        "last_modified": col("after.last_modified"),
        "size_bytes": col("after.size_bytes"),
        "downloaded": col("downloaded") & (col("after.updates") == 0),
        "updates": zeroifnull("updates") + col("after.updates"),
    }
    merged = joined.withColumn("after", final_state).withColumns(changes)
    return merged.select(
        *COLUMNS, "updates", is_inserted.alias("inserted"), "after.contested"
    )


def merge_crawl(manifest: DataFrame, crawl: DataFrame) -> DataFrame:
    """Run ``merge`` for the observations of a single ``crawled_at``, so ``updates`` is 0 or 1.

    An observation whose size matches every manifest row for its file cannot insert or update. Only
    the rest are ranked, and if they are few enough to broadcast, rows of other files are not shuffled.
    """
    manifest = manifest.select(*COLUMNS)
    size = col("size_bytes")
    known_sizes = manifest.groupBy(*FILE_KEY).agg(
        when(F.min(size) == F.max(size), F.min(size)).alias("known_size")
    )
    known_sizes = known_sizes.withColumn("known", lit(True))
    observations = lookup(
        crawl.withColumnRenamed("source", "source_name"), known_sizes, FILE_KEY
    )
    candidates, metrics = checkpoint_and_measure(
        observations.filter(coalesce(size != col("known_size"), lit(True))),
        rows=count("*"),
    )
    new_files = candidates.filter(col("known").isNull())
    if metrics["rows"] > BROADCAST_ROWS:
        return merge(manifest, candidates, new_files)
    defaults = {"updates": lit(0), "inserted": lit(False), "contested": lit(False)}
    unchanged = anti_join(
        manifest, candidates, FILE_KEY, table_rows=metrics["rows"]
    ).withColumns(defaults)
    return merge(
        semi_join(manifest, candidates, FILE_KEY, table_rows=metrics["rows"]),
        candidates,
        new_files,
    ).unionByName(unchanged)


def replay_crawls(
    manifest: DataFrame, discovered: DataFrame, crawls_per_step: int = CRAWLS_PER_STEP
) -> DataFrame:
    """Merge a crawl backlog of any length in batches; ``updates`` counts the crawls that updated each row."""
    manifest = manifest.withColumn("updates", lit(0).cast("bigint"))
    for step, observations in enumerate(_batch_crawls(discovered, crawls_per_step)):
        manifest = merge(checkpoint(manifest) if step else manifest, observations)
        manifest = manifest.select(*COLUMNS, "updates")
    return manifest


def write_merged_manifest(draft: Draft, merged: DataFrame) -> DataFrame:
    """Write a merged manifest and its conflicts; return the stored rows to avoid recomputing the merge."""
    merged = draft.write(TABLE, merged, columns=COLUMNS)
    draft.write(CONFLICTS, merged.filter("contested").select(*COLUMNS))
    return merged


def manifest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest crawl into the manifest; ``action`` is ``inserted``, ``updated`` or ``kept``."""
    observations = get_latest_crawl(read_table(spark, data_dir, "discovered_files"))
    draft = Store(spark, work_folder(spark, "manifest")).begin()
    merged = write_merged_manifest(
        draft, merge(read_table(spark, data_dir, TABLE), observations)
    )
    draft.commit()
    action = when(col("inserted"), "inserted").when(col("updates") > 0, "updated")
    return merged.select(*COLUMNS, action.otherwise("kept").alias("action"))


def manifest_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill after an outage: merge all crawls as if each had been merged on the day it ran."""
    discovered = read_table(spark, data_dir, "discovered_files")
    replayed = replay_crawls(read_table(spark, data_dir, TABLE), discovered)
    return Manifest(spark, work_folder(spark, "manifest")).replace(replayed)


def _group_crawls_by_file(observations: DataFrame) -> DataFrame:
    """Collect each file's ``crawls``, oldest first, each with its update candidates in rank order.

    A manifest row excludes the candidates of one size and those of one modified time, so its top
    two eligible candidates rank in the top three for both their size and their time. After pruning
    to those, at most six others outrank them. Eight candidates are therefore enough to select the
    update and detect a conflict for any row, however many observations the file has.
    """
    crawl_key = [*FILE_KEY, "crawled_at"]
    rank_order = [desc("modified"), desc("size_bytes")]
    candidates = observations.groupBy(*crawl_key, "modified", "size_bytes").agg(
        count("*").alias("copies")
    )
    # Rows are already deduplicated, and all the windows and both aggregations reuse this one shuffle.
    candidates = candidates.repartition(*FILE_KEY)
    for extra_keys, limit in ((["size_bytes"], 3), (["modified"], 3), ([], 8)):
        candidates = top_per_group(
            candidates, crawl_key + extra_keys, rank_order, limit
        ).drop("position")

    candidate = struct("modified", "size_bytes", "copies")
    return (
        candidates.groupBy(*crawl_key)
        .agg(sort_array(collect_list(candidate), asc=False).alias("offers"))
        .groupBy(*FILE_KEY)
        .agg(sort_array(collect_list(struct("crawled_at", "offers"))).alias("crawls"))
    )


def _make_merge_state(
    last_modified: Column, size_bytes: Column, updates: Column, has_conflict: Column
) -> Column:
    return struct(
        last_modified.alias("last_modified"),
        size_bytes.alias("size_bytes"),
        updates.alias("updates"),
        has_conflict.alias("contested"),
    )


def _apply_crawl(row: Column, crawl: Column) -> Column:
    last_modified_ts = row["last_modified"].cast("timestamp_ntz")
    eligible = F.filter(
        crawl["offers"],
        lambda candidate: (candidate["modified"] != last_modified_ts)
        & (candidate["size_bytes"] != row["size_bytes"]),
    )
    selected = get(eligible, 0)
    has_conflict = row["contested"] | (F.size(eligible) > 1) | (selected["copies"] > 1)
    updated = _make_merge_state(
        selected["modified"].cast("date"),
        selected["size_bytes"],
        row["updates"] + 1,
        has_conflict,
    )
    return when(selected.isNotNull(), updated).otherwise(row)


def _batch_crawls(discovered: DataFrame, crawls_per_step: int) -> Iterator[DataFrame]:
    """Yield all observations in batches of up to ``crawls_per_step`` consecutive crawls."""
    crawled_at = col("crawled_at")
    while True:
        crawls = discovered.select(crawled_at).distinct().orderBy(crawled_at)
        next_start = crawls.offset(crawls_per_step).first()
        if next_start is None:
            yield discovered
            return
        in_batch = crawled_at < timestamp_ntz_literal(next_start.crawled_at)
        yield discovered.filter(in_batch)
        discovered = discovered.filter(~in_batch)
