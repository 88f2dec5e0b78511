WITH days AS (
  SELECT snapshot_label, lead(snapshot_label) OVER (ORDER BY snapshot_label) AS next_label
  FROM (SELECT DISTINCT snapshot_label FROM registry)
), entries AS (
  SELECT snapshot_label, nr_cpf_candidato AS id, name_key, nr_candidato AS figure_id,
    aliased_state_key, ds_situacao_candidatura = 'INAPTO' AS barred
  FROM {keyed_registry}
  WHERE id IS NOT NULL AND (barred OR row_id IN (SELECT row_id FROM {eligible_rows}))
  QUALIFY count(*) OVER (PARTITION BY snapshot_label, id, barred) = 1
), standings AS (
  SELECT row_id, snapshot_label, next_label,
    CASE
      WHEN bool_or(barred) THEN 'denied'
      WHEN count(id) = 1 THEN 'matched'
      WHEN count(id) > 1 THEN 'review'
      ELSE 'unmatched'
    END AS outcome,
    if(outcome = 'matched', min(id), NULL) AS nr_cpf_candidato
  FROM (SELECT * FROM {keyed_profiles}, days)
  LEFT JOIN entries USING (snapshot_label, name_key, figure_id, aliased_state_key)
  GROUP BY row_id, snapshot_label, next_label
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY snapshot_label)
    - row_number() OVER (PARTITION BY row_id, outcome, nr_cpf_candidato ORDER BY snapshot_label)
    AS run
  FROM standings
)
SELECT row_id, min(snapshot_label) AS valid_from,
  last(next_label ORDER BY snapshot_label) AS valid_to, outcome, nr_cpf_candidato
FROM runs GROUP BY row_id, outcome, nr_cpf_candidato, run
