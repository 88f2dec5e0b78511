-- The pairs from which the one-to-one assignment picks.
WITH pairs AS (
  SELECT row_id, nr_cpf_candidato, [{match_key: name_x}, {match_key: name_y}] AS keys
  FROM {link_exact}
)
SELECT {edit_distance: keys}::INTEGER AS distance, row_id, nr_cpf_candidato
FROM pairs
WHERE keys[1] <> '' AND keys[2] <> '' AND 2 * distance <= greatest(length(keys[1]), length(keys[2]))
