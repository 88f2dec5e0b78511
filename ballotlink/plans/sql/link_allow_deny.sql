WITH links AS (
  SELECT row_id, min(n_persons) AS n_persons, min(nr_cpf_candidato) AS id
  FROM {link_normalized} GROUP BY row_id
), routed AS (
  SELECT row_id, id,
    CASE
      WHEN EXISTS (
        SELECT 1 FROM {deny_list} b WHERE b.name_key = p.name_key AND nr_candidato = figure_id
          AND b.aliased_state_key = p.aliased_state_key) THEN 'denied'
      WHEN n_persons = 1 THEN 'matched'
      WHEN n_persons > 1 THEN 'review'
      ELSE 'unmatched'
    END AS outcome
  FROM {keyed_profiles} p JOIN links USING (row_id)
)
SELECT row_id, outcome, if(outcome = 'matched', id, NULL) AS nr_cpf_candidato FROM routed
