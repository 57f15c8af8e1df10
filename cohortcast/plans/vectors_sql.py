"""Reference SQL (DuckDB dialect) for the per-dimension statistics of the
`embeddings` table, registered as a view under its own name."""

USABLE_CTE = """
present AS (SELECT vec_id, embedding FROM embeddings WHERE embedding IS NOT NULL),
len AS (SELECT len(embedding) AS n FROM present GROUP BY 1 ORDER BY count(*) DESC, n DESC LIMIT 1),
usable AS (SELECT vec_id, embedding FROM present
           WHERE len(embedding) = (SELECT n FROM len)
             AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))))
"""

VECTOR_COLUMN_STATS_SQL = f"""
WITH {USABLE_CTE},
cells AS (SELECT (generate_subscripts(embedding, 1) - 1)::INT AS dim, unnest(embedding)::DOUBLE AS x FROM usable)
SELECT dim, avg(x) AS mean, stddev_samp(x) AS std, count(*)::BIGINT AS vectors FROM cells GROUP BY dim
"""

STANDARDIZE_VECTORS_SQL = f"""
WITH {USABLE_CTE},
cells AS (SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS dim, unnest(embedding)::DOUBLE AS x
          FROM usable),
stats AS (SELECT dim, avg(x) AS mean, stddev_samp(x) AS std FROM cells GROUP BY dim)
SELECT vec_id, list(CASE WHEN coalesce(std, 0) = 0 THEN 0.0 ELSE (x - mean) / std END ORDER BY dim) AS scaled
FROM cells JOIN stats USING (dim)
GROUP BY vec_id
"""

ORACLES = {"vector_column_stats": VECTOR_COLUMN_STATS_SQL, "standardize_vectors": STANDARDIZE_VECTORS_SQL}
