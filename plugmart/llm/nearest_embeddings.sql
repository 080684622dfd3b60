-- For every fiftieth vector, the five others of largest inner product, by comparing all of them.
WITH quantized AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::bigint AS score
    FROM quantized AS query JOIN quantized AS other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::int AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
