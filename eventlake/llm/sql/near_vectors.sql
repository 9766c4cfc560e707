WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), pairs AS MATERIALIZED (
    SELECT one.vec_id AS a, other.vec_id AS b, one.vector AS u, other.vector AS v
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND len(one.vector) = len(other.vector)
), links AS (
    SELECT a, b FROM pairs WHERE a <> b AND list_cosine_similarity(u, v) >= 0.93
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN links ON a = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
