WITH pairs AS (
  SELECT row_id, nr_cpf_candidato, [p.name_key, r.name_key] AS keys
  FROM {unlinked_profiles} p JOIN {latest_persons} r ON figure_id = nr_candidato
  WHERE p.name_key <> '' AND r.name_key <> ''
), measured AS (
  SELECT row_id, nr_cpf_candidato, {edit_distance: keys}::INTEGER AS distance FROM pairs
)
SELECT *, count(*) OVER (PARTITION BY row_id) AS n_candidates
FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY distance, nr_cpf_candidato) = 1
