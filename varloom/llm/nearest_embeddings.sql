WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT
        asking.vec_id AS query_id,
        found.vec_id,
        coalesce(
            list_sum(list_transform(list_zip(asking.weights, found.weights), lambda p: p[1] * p[2])), 0
        )::BIGINT AS score
    FROM vectors AS asking
    JOIN vectors AS found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 20
