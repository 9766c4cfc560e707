"""Compute exact connected components from LSH buckets without materializing candidate pairs.

Nodes are compared in groups. Each group is keyed by its anchor component (the ``meeting`` column). Nodes in
that component are anchors and all others are probes. Anchors are already connected, so they are never
compared with each other.

1. Compare each node with its most frequent bucket leader. This connects a duplicate cluster of any size.
2. Group unresolved buckets (those that still span several components) by their largest component. In
   oversized groups, compare probes with only a sample of anchors while that keeps reducing the probe count.
3. Prune the remaining oversized groups of nodes that provably cannot link to another component.
4. Compare all remaining nodes exhaustively, so no link within a bucket is missed.

The first three steps are linear. Each group is split into tiles of bounded size. A task compares the full
shingle sets in a tile and returns just enough edges to connect the similar nodes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventlake.llm.arrays import lengths_to_offsets, slice_text_batches
from eventlake.llm.similarity_sketch import count_shared_shingles, build_shingle_sets
from eventlake.operators.components import connected_components, find_local_components
from eventlake.operators.lookup import lookup, semi_join
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Approximate limits on nodes and shingles per block. A tile consists of two blocks.
BLOCK_NODES = 512
BLOCK_SHINGLES = 300_000
# Above this many probe blocks, the linear steps are cheaper than comparing all of a group's tiles.
MAX_PROBE_BLOCKS = 4

MEMBERSHIP_COLUMNS = ["meeting", "node", "component", "size"]


@dataclass(frozen=True)
class SimilarityLinker:
    """Link ``nodes`` whose shingle sets have a Jaccard similarity of at least ``similar``.

    Each ``node`` has a ``text``, a shingle set ``size``, its shared ``buckets``, and their most frequent ``leader``.
    """

    nodes: DataFrame
    shingle_words: int
    similar: Fraction
    interim: Callable[[DataFrame], DataFrame]
    block_nodes: int = BLOCK_NODES

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``node`` that has at least one edge."""
        edges = self._hold(
            self._in_blocks(_group_with_leaders(self.nodes)), guests_mingle=False
        )
        # Start with a one-hop approximation. It may split a few components but never merges distinct ones.
        components = edges.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("component")
        )
        prev_oversized_probe_count = math.inf
        while True:
            unresolved = self.interim(
                self._in_blocks(
                    _group_with_largest_component(
                        with_component(self.nodes, components)
                    )
                )
            )
            oversized_probe_count = unresolved.filter(
                _is_oversized_group() & ~_is_anchor_component()
            ).count()
            if not 0 < oversized_probe_count < prev_oversized_probe_count / 2:
                break
            sampled_groups = unresolved.filter(
                _is_oversized_group() & (_block_index() <= col("guests"))
            ).withColumn("hosts", lit(1))
            edges = edges.union(self._hold(sampled_groups, guests_mingle=False))
            components = connected_components(edges)
            prev_oversized_probe_count = oversized_probe_count

        if oversized_probe_count:
            pruned_groups = self._in_blocks(
                self.interim(self._thin_out(unresolved.filter(_is_oversized_group())))
            )
            unresolved = unresolved.filter(~_is_oversized_group()).unionByName(
                pruned_groups
            )
        return connected_components(
            edges.union(self._hold(unresolved, guests_mingle=True))
        )

    def _in_blocks(self, groups: DataFrame) -> DataFrame:
        """Add each group's probe (``guests``) and anchor (``hosts``) block counts, dropping groups without probes."""

        def count_blocks(condition: Column) -> Column:
            weight = greatest("size", lit(BLOCK_SHINGLES // self.block_nodes))
            return ceil(F.sum(when(condition, weight).otherwise(0)) / BLOCK_SHINGLES)

        count_exprs = (
            count_blocks(~_is_anchor_component()).alias("guests"),
            count_blocks(_is_anchor_component()).alias("hosts"),
        )
        block_counts = (
            groups.groupBy("meeting").agg(*count_exprs).filter(col("guests") > 0)
        )
        return lookup(groups, block_counts, ["meeting"], "inner")

    def _hold(self, groups: DataFrame, guests_mingle: bool) -> DataFrame:
        """Find edges by comparing probe blocks with anchor blocks, and with each other if ``guests_mingle`` is set."""
        num_probe_blocks = col("guests")
        block = col("block")
        width = self.shingle_words
        threshold = self.similar
        probe_partners = sequence(
            lit(0) if guests_mingle else num_probe_blocks,
            num_probe_blocks + greatest("hosts", lit(1)) - 1,
        )
        partners = when(
            _is_anchor_component(), sequence(lit(0), num_probe_blocks - 1)
        ).otherwise(array_remove(probe_partners, block))
        tile_coords = (
            least(block, "partner").alias("row"),
            greatest(block, "partner").alias("column"),
        )
        return self.interim(
            lookup(groups, self.nodes.select("node", "text"), ["node"])
            .withColumn("block", _block_index())
            .withColumn("partner", explode(partners))
            .select("meeting", *tile_coords, "block", "node", "text")
            .groupBy("meeting", "row", "column")
            .applyInArrow(
                lambda tile: _link_tile(width, threshold, tile), "a bigint, b bigint"
            )
        )

    def _thin_out(self, oversized_groups: DataFrame) -> DataFrame:
        """Prune nodes that share too few shingles with the other components in their group to reach the threshold.

        This bound rules out texts that share only one passage, as well as two distinct duplicate clusters.
        """
        width = self.shingle_words

        @arrow_udf("array<bigint>")
        def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in slice_text_batches(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                shingles, sizes = build_shingle_sets(batch["text"], width)
                yield pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes), shingles.view(np.int64)
                )

        texts = lookup(oversized_groups, self.nodes.select("node", "text"), ["node"])
        node_shingles = self.interim(
            texts.select(*MEMBERSHIP_COLUMNS, compute_shingles("text").alias("shingle"))
        )
        node_shingles = node_shingles.withColumn("shingle", explode("shingle"))
        group_shingles = node_shingles.groupBy("meeting", "shingle").agg(
            (F.min("component") != F.max("component")).alias("is_spread")
        )
        overlap_counts = (
            semi_join(
                node_shingles,
                group_shingles.filter("is_spread"),
                ["meeting", "shingle"],
            )
            .groupBy(*MEMBERSHIP_COLUMNS)
            .count()
        )
        with_min_size = lookup(
            overlap_counts,
            oversized_groups.groupBy("meeting").agg(F.min("size").alias("smallest")),
            ["meeting"],
        )
        min_union_size = col("size") + greatest(col("smallest") - col("count"), lit(0))
        can_reach_threshold = (
            col("count") * self.similar.denominator
            >= min_union_size * self.similar.numerator
        )
        return with_min_size.filter(can_reach_threshold).select(*MEMBERSHIP_COLUMNS)


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node's own id if it has no edges."""
    return lookup(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _group_with_leaders(nodes: DataFrame) -> DataFrame:
    probes = nodes.select(col("leader").alias("meeting"), "node", "size").dropna()
    # A leader always gets its own block, so its actual size does not matter.
    anchors = (
        probes.select("meeting")
        .distinct()
        .withColumns({"node": col("meeting"), "size": lit(1)})
    )
    return probes.unionByName(anchors).withColumn("component", col("node"))


def _group_with_largest_component(nodes: DataFrame) -> DataFrame:
    bucket_members = nodes.select(
        "node", "component", "size", explode("buckets").alias("bucket")
    )
    components_by_bucket = (
        bucket_members.groupBy("bucket", "component").count().groupBy("bucket")
    )
    largest_component = max_by("component", struct("count", -col("component")))
    unresolved = components_by_bucket.agg(
        largest_component.alias("meeting"), count("*").alias("parties")
    ).filter(col("parties") > 1)
    return (
        lookup(bucket_members, unresolved, ["bucket"], "inner")
        .select(*MEMBERSHIP_COLUMNS)
        .distinct()
    )


def _is_anchor_component() -> Column:
    return col("component") == col("meeting")


def _is_oversized_group() -> Column:
    return col("guests") > MAX_PROBE_BLOCKS


def _block_index() -> Column:
    """Hash each node to a block within its group. Probe blocks are numbered first, then anchor blocks."""
    node_hash = xxhash64("node")
    return when(
        _is_anchor_component(), col("guests") + pmod(node_hash, "hosts")
    ).otherwise(pmod(node_hash, "guests"))


def _link_tile(width: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    nodes = tile["node"].to_numpy()
    probe_indices = np.flatnonzero(tile["block"].to_numpy() == tile["row"].to_numpy())
    shingles, sizes = build_shingle_sets(tile["text"].combine_chunks(), width)
    intersection_sizes = count_shared_shingles(shingles, sizes, probe_indices)
    union_sizes = sizes[probe_indices, None] + sizes - intersection_sizes
    left, right = np.nonzero(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    roots = nodes[find_local_components(len(nodes), probe_indices[left], right)]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
