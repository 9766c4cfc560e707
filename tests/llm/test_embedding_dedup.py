import numpy as np
import pyarrow as pa

from eventlake.llm.embedding_dedup import mark_near_vectors
from eventlake.llm.quantizer import fit_quantizer
from tests.helpers import assert_rows, make_df
from tests.llm.corpora import SCHEMAS, find_components


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def get_marked_rows_and_expected_links(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
):
    vectors = vectors.astype(np.float32)
    normalized = unit_vectors(vectors.astype(np.float64))
    links = (
        (normalized @ normalized.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(len(labels), dtype=bool)
    )
    df = make_df(
        spark,
        zip(range(len(labels)), vectors.tolist(), labels.tolist()),
        SCHEMAS["embeddings"],
    )
    return (
        mark_near_vectors(df, **options).drop("embedding").orderBy("vec_id").collect(),
        links,
    )


def test_recall_against_brute_force_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    base = unit_vectors(rng.normal(size=(1500, 64)))
    vectors = np.concatenate(
        [base, rotate_vectors(rng, base, 0.9301), rotate_vectors(rng, base, 0.9299)]
    )
    marked, links = get_marked_rows_and_expected_links(
        spark, vectors, np.zeros(4500, int), sample_rows=2000
    )
    link_counts = np.array([row.n_links for row in marked])
    assert (link_counts <= links.sum(axis=1)).all()
    assert links.sum() >= 3000 and link_counts.sum() >= 0.98 * links.sum()


def test_dense_cluster_spanning_many_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    cluster = np.ones((200, 10)) + rng.normal(scale=0.45, size=(200, 10))
    vectors = np.concatenate(
        [cluster, cluster[:50], 7 * cluster[:50], rng.normal(size=(200, 10))]
    )
    marked, links = get_marked_rows_and_expected_links(
        spark, vectors, rng.integers(0, 2, 500), tile_side=8, recall=1.0
    )
    assert [row.n_links for row in marked] == links.sum(axis=1).tolist()
    assert [row.component_id for row in marked] == find_components(
        500, lambda i, j: links[i, j]
    )


def test_skewed_near_duplicate_clusters_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centre = np.repeat(unit_vectors(rng.normal(size=(1, 16))), 400, axis=0)
    nearby_centre = np.repeat(rotate_vectors(rng, centre[:1], 0.92), 200, axis=0)
    clusters = [
        rotate_vectors(rng, centre, 0.995),
        rotate_vectors(rng, nearby_centre, 0.99),
        rotate_vectors(rng, centre[:100], 0.94),
    ]
    vectors = np.concatenate([*clusters, rng.normal(size=(500, 16))])
    marked, links = get_marked_rows_and_expected_links(
        spark, vectors, rng.integers(0, 2, 1200), tile_side=64, recall=1.0
    )
    link_counts = np.array([row.n_links for row in marked])
    assert (
        link_counts <= links.sum(axis=1)
    ).all() and link_counts.sum() >= 0.99 * links.sum()
    assert [row.component_id for row in marked] == find_components(
        1200, lambda i, j: links[i, j]
    )


def test_asymmetric_distance_error_is_bounded_by_quantization_error():
    vectors = pa.array(list(np.random.default_rng(3).normal(size=(1000, 30))))
    quantizer = fit_quantizer(vectors, 1, 0.93, 0.999)
    points = quantizer.fit_in(vectors)
    _, codes, errors = quantizer.encode(points)
    approx_distances = np.sqrt(
        np.maximum(quantizer.asymmetric_distances(points[:50], 0, codes), 0)
    )
    exact_distances = np.linalg.norm(points[:, None] - points[:50], axis=2)
    assert codes.shape == (1000, 8) and errors.mean() < 0.35
    assert (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-3).all()


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, [1.0]),
        (5, [2.0]),
        (5, [2.0]),
        (9, [3.0]),
        (None, [-1.0]),
        (None, None),
    ]
    vectors_df = make_df(spark, [(*row, 0) for row in rows], SCHEMAS["embeddings"])
    expected = [
        (None, 3, 5, False),
        (5, 3, 5, True),
        (5, 3, 5, True),
        (9, 3, 5, False),
        *[(None, 0, None, True)] * 2,
    ]
    assert_rows(mark_near_vectors(vectors_df).drop("embedding", "label"), expected)
