"""Near-duplicate embedding detection using an IVF-PQ index, verified by exact cosine similarity.

Identical vectors are collapsed into one node. Each node is encoded with product quantisation (PQ), assigned
to one inverted file (IVF) list, and used as a query against its nearest lists. Within a list, lookup tables
give the distance from each query to each code. A pair remains a candidate unless that distance, minus the
code's quantisation error, rules out a match. Quantisation therefore causes no false negatives: a pair is
missed only if its lists were not probed.

Each list is split into tiles of bounded size, which spreads large lists across many tasks. A tile returns
one count and one edge per node rather than all pairs. A large cluster of near-duplicates would still have
quadratic cost. However, nodes within half the threshold angle of a common centroid are all linked, so links
inside such a dense cluster (the ``spot`` column) are counted directly, and no tile compares it with itself.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from eventlake.llm.arrays import as_bytes
from eventlake.llm.corpus import join_results, read_corpus, uniform, with_struct_fields
from eventlake.llm.meetings import with_component
from eventlake.llm.quantizer import BLOCK_ROWS, Quantizer, fit_quantizer
from eventlake.operators.components import connected_components, find_local_components
from eventlake.operators.lookup import lookup
from eventlake.storage.scratch import interim_tables, materialize
from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

IVF_LIST_KEY = ["label", "dims", "list"]
SAMPLE_ROWS_PER_LIST = 16
# Minimum dense cluster size in the first sample block (limits the cluster count), and the "no cluster" sentinel.
SPOT_ROWS, NO_SPOT = 32, -1
# Tolerance for rounding error in single-precision squared distances and cosines.
COSINE_TOLERANCE = 1e-3


def mark_near_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.999,
    sample_rows: int = 20_000,
    tile_side: int = 1024,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's minimum ``vec_id``) and ``kept`` (the row has that id).

    Two rows are linked if they share a ``label`` and their ``embedding`` values have a double-precision cosine
    similarity of at least ``cosine``. The index covers all rows but is trained on at most ``sample_rows``
    vectors, with up to one IVF list per 16 sampled vectors. It probes enough lists to reach ``recall`` for
    pairs exactly at the threshold.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows are linked to each
    other and get the same result, as do all rows tied for the minimum id. Null ids sort last. Empty input
    gives empty output. Existing columns are preserved unless an added column has the same name.
    """
    if not 0 < cosine <= 1:
        raise ValueError("The cosine must be above 0 and at most 1")
    join_key = {"label": col("label"), "vector": col("embedding")}
    vec_id = col("vec_id").cast("bigint")

    with interim_tables(vectors.sparkSession) as interim:
        valid_vectors = vectors.filter(
            col("label").isNotNull() & _is_finite_nonzero(join_key["vector"])
        )
        nodes = valid_vectors.groupBy(
            *(value.alias(name) for name, value in join_key.items())
        )
        nodes = nodes.agg(F.min(vec_id).alias("least_id"), count("*").alias("copies"))
        nodes = interim(
            nodes.withColumns(
                {"node": monotonically_increasing_id(), "dims": size("vector")}
            )
        )

        quantizer, centroids = _fit_index(nodes, cosine, recall, sample_rows)
        indexed = interim(_index_vectors(nodes, quantizer, centroids, cosine))
        tiles = _build_tiles(indexed, tile_side).groupBy(
            *IVF_LIST_KEY, "spots", "row", "column"
        )
        schema = "node bigint, links bigint, leader bigint"
        links = tiles.applyInArrow(
            lambda tile: _link_tile(quantizer, cosine, tile), schema
        )
        links = interim(links.union(_link_within_dense_clusters(indexed)))

        components = connected_components(
            links.selectExpr("node AS a", "leader AS b").filter("a != b").distinct()
        )
        labelled = with_component(nodes.select("node", "least_id"), components)
        min_ids = labelled.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        results = lookup(
            nodes,
            lookup(lookup(labelled, min_ids, ["component"]), degrees, ["node"]),
            ["node"],
        )
        n_links = coalesce("links", lit(0)) + col("copies") - 1
        results = materialize(
            results.select(*join_key, n_links.alias("n_links"), "component_id")
        )

    return (
        join_results(vectors, join_key, results)
        .withColumns(
            {
                "n_links": coalesce("n_links", lit(0)),
                "component_id": coalesce("component_id", vec_id),
            }
        )
        .withColumn("kept", vec_id.eqNullSafe(col("component_id")))
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label by linking pairs with a cosine similarity of at least 0.93."""
    marked = mark_near_vectors(read_corpus(spark, data_dir, "embeddings"))
    return marked.select("vec_id", "n_links", "component_id", "kept")


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _fit_index(
    nodes: DataFrame, cosine: float, recall: float, sample_rows: int
) -> tuple[Quantizer | None, np.ndarray]:
    """Fit a quantiser with about sqrt(largest label size) IVF lists, and find the dense cluster centroids."""
    num_nodes, max_group_size = (
        nodes.groupBy("label", "dims")
        .count()
        .select(F.sum("count"), F.max("count"))
        .first()
    )
    if not num_nodes:
        return None, np.zeros((0, 0))
    sample = nodes.filter(
        uniform("vector", "label") < (1.25 * sample_rows + 50) / num_nodes
    ).select("vector")
    sample = (
        sample.orderBy(F.hash("vector"), "vector")
        .limit(sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    num_lists = max(
        min(math.isqrt(max_group_size), len(sample) // SAMPLE_ROWS_PER_LIST), 1
    )
    quantizer = fit_quantizer(sample, num_lists, cosine, recall)

    unit_vectors = quantizer.fit_in(sample[:BLOCK_ROWS])
    centroids = []
    is_close = unit_vectors @ unit_vectors.T >= _half_angle_cosine(cosine)
    while is_close.sum(axis=1).max() >= SPOT_ROWS:
        in_cluster = is_close[is_close.sum(axis=1).argmax()].copy()
        centroids.append(
            unit_vectors[in_cluster].sum(axis=0)
            / np.linalg.norm(unit_vectors[in_cluster].sum(axis=0))
        )
        is_close[:, in_cluster] = False
    return quantizer, np.reshape(centroids, (-1, unit_vectors.shape[1]))


def _half_angle_cosine(cosine: float) -> float:
    return math.sqrt((1 + cosine) / 2) + COSINE_TOLERANCE


def _index_vectors(
    nodes: DataFrame, quantizer: Quantizer, centroids: np.ndarray, cosine: float
) -> DataFrame:
    @arrow_udf("lists array<bigint>, code binary, error float, spot bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), BLOCK_ROWS):
                unit_vectors = quantizer.fit_in(vectors.slice(start, BLOCK_ROWS))
                nearest_lists, codes, errors = quantizer.encode(unit_vectors)
                clusters = np.where(
                    unit_vectors @ centroids.T >= _half_angle_cosine(cosine),
                    np.arange(len(centroids)),
                    NO_SPOT,
                )
                encoded = {
                    "lists": list(nearest_lists),
                    "code": [code.tobytes() for code in codes],
                    "error": errors,
                }
                yield pa.record_batch(
                    encoded | {"spot": clusters.max(axis=1, initial=NO_SPOT)}
                ).to_struct_array()

    return with_struct_fields(nodes, encode("vector"))


def _link_within_dense_clusters(indexed: DataFrame) -> DataFrame:
    cluster_key = ["label", "dims", "spot"]
    members = indexed.filter(col("spot") != NO_SPOT)
    totals = members.groupBy(*cluster_key).agg(
        F.sum("copies").alias("rows"), F.min("node").alias("leader")
    )
    return lookup(members, totals, cluster_key).select(
        "node", col("rows") - col("copies"), "leader"
    )


def _build_tiles(indexed: DataFrame, tile_side: int) -> DataFrame:
    """Partition each IVF list into a grid of tiles, with its members as rows and its queries as columns.

    A list has one grid for each pair of clusters (``spots``) that must be compared. A node skips lists
    with a lower id than its own, so that each pair is compared only once.
    """
    assigned_list = col("lists")[0]
    is_member = col("is_member")
    list_ids = array_prepend(
        F.filter("lists", lambda list_id: list_id >= assigned_list), assigned_list
    )
    entries = indexed.select(
        "node", "label", "dims", "spot", posexplode(list_ids).alias("position", "list")
    )
    entries = entries.withColumn("is_member", col("position") == 0).drop("position")

    blocks = entries.groupBy(*IVF_LIST_KEY, "is_member", "spot").agg(
        ceil(count("*") / tile_side).alias("blocks")
    )
    rows = (
        blocks.filter(is_member)
        .select(*IVF_LIST_KEY, "spot", "blocks")
        .toDF(*IVF_LIST_KEY, "row_spot", "rows")
    )
    columns = (
        blocks.filter(~is_member)
        .select(*IVF_LIST_KEY, "spot", "blocks")
        .toDF(*IVF_LIST_KEY, "column_spot", "columns")
    )
    both_sides = stack(lit(2), lit(True), "row_spot", lit(False), "column_spot").alias(
        "is_member", "spot"
    )
    grids = (
        rows.join(columns.hint("merge"), IVF_LIST_KEY)
        .filter((col("row_spot") != col("column_spot")) | (col("row_spot") == NO_SPOT))
        .select(
            *IVF_LIST_KEY,
            "rows",
            "columns",
            struct("row_spot", "column_spot").alias("spots"),
            both_sides,
        )
    )

    def assign_blocks(num_blocks_col: str, is_hashed_axis: Column) -> Column:
        hash_bucket = array(pmod(xxhash64("node"), num_blocks_col))
        return explode(
            when(is_hashed_axis, hash_bucket).otherwise(
                sequence(lit(0), col(num_blocks_col) - 1)
            )
        )

    assignments = (
        lookup(entries, grids, [*IVF_LIST_KEY, "is_member", "spot"], "inner")
        .withColumn("row", assign_blocks("rows", is_member))
        .withColumn("column", assign_blocks("columns", ~is_member))
        .drop("rows", "columns", "spot")
    )
    # Join the vectors last, so that their replicas are shuffled only once, when grouping by tile.
    payloads = indexed.select(
        "node", "copies", assigned_list.alias("home"), "code", "error", "vector"
    )
    return lookup(assignments, payloads, ["node"]).withColumn(
        "code", when(is_member, col("code"))
    )


def _link_tile(quantizer: Quantizer, cosine: float, tile: pa.Table) -> pa.Table:
    """Return each linked ``node`` in the tile, its linked row count (``links``) and its component's ``leader``."""
    nodes, copies, assigned_lists, is_member = (
        tile[name].to_numpy() for name in ("node", "copies", "home", "is_member")
    )
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    left = right = np.zeros(0, np.intp)
    if len(members) and len(queries):
        vectors = tile["vector"].combine_chunks()
        list_id = tile["list"][0].as_py()
        codes = np.frombuffer(
            b"".join(as_bytes(tile["code"])[members]), np.uint8
        ).reshape(len(members), -1)
        distances = quantizer.asymmetric_distances(
            quantizer.fit_in(vectors.take(queries)), list_id, codes
        )
        search_radius = (
            math.sqrt(2 - 2 * cosine) + tile["error"].to_numpy()[members, None]
        )
        is_new_pair = (assigned_lists[queries] != list_id) | (
            nodes[queries] < nodes[members, None]
        )
        candidates = is_new_pair & (
            distances <= np.square(search_radius) + COSINE_TOLERANCE
        )

        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        members, queries = members[rows], queries[columns]
        exact = (
            vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        )
        left, right = np.nonzero(
            candidates[rows][:, columns]
            & (_pairwise_cosine_similarity(exact[members], exact[queries]) >= cosine)
        )
        left, right = members[left], queries[right]

    degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    result = {
        "node": nodes,
        "links": degrees.astype(np.int64),
        "leader": nodes[find_local_components(len(nodes), left, right)],
    }
    return pa.table({name: values[degrees > 0] for name, values in result.items()})


def _pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    left, right = (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
        for matrix in (left, right)
    )
    return (
        left
        @ right.T
        / np.sqrt(np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1)))
    )
