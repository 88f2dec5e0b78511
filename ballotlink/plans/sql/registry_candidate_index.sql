WITH signed AS (
  SELECT row_id, snapshot_label, nullif(nr_cpf_candidato, '00000000000') AS id,
    if(name_key <> '' AND nr_candidato <> '' AND aliased_state_key <> '',
       [name_key, nr_candidato, aliased_state_key], NULL) AS signature
  FROM {keyed_registry}
), counted AS (
  SELECT *, count(DISTINCT id) OVER same AS n_ids, min(id) OVER same AS least
  FROM signed WINDOW same AS (PARTITION BY signature)
), placed AS (
  SELECT *,
    CASE
      WHEN id IS NOT NULL THEN 'id'
      WHEN signature IS NULL THEN 'alone'
      WHEN n_ids = 1 THEN 'recovered'
      WHEN n_ids = 0 THEN 'anonymous'
      ELSE 'ambiguous'
    END AS basis,
    if(basis = 'recovered', least, id) AS person_id,
    CASE
      WHEN person_id IS NOT NULL THEN [person_id]
      WHEN basis = 'anonymous' THEN signature
      ELSE ['row', row_id::VARCHAR]
    END AS candidate
  FROM counted
)
SELECT row_id, min(row_id) OVER same AS candidate_key, person_id, basis,
  count(DISTINCT snapshot_label) OVER same AS n_snapshots
FROM placed WINDOW same AS (PARTITION BY candidate)
