-- uses: usable_vectors
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM (SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector) AS score
      FROM usable_vectors q JOIN usable_vectors v ON q.vec_id <> v.vec_id
      WHERE q.vec_id % 20 = 0)
QUALIFY rank <= 20
