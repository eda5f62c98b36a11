WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asker.vec_id AS query_id, other.vec_id,
           CAST(list_inner_product(asker.steps, other.steps) AS BIGINT) AS score
    FROM quantised AS asker
    JOIN quantised AS other ON other.vec_id <> asker.vec_id
    WHERE asker.vec_id % 20 = 0
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
