SELECT vec_id, label, embedding::DOUBLE[] AS vector
FROM embeddings
WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
  AND list_bool_or([x <> 0 FOR x IN embedding])
