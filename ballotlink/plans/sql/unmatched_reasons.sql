WITH others AS (
  SELECT * FROM {keyed_registry}
  WHERE snapshot_label = '1309' AND row_id NOT IN (
    SELECT row_id FROM {eligible_rows} SEMI JOIN {latest_persons} USING (nr_cpf_candidato))
)
SELECT row_id,
  CASE
    WHEN name_key IS NULL OR figure_id IS NULL OR aliased_state_key IS NULL THEN 'missing_field'
    WHEN EXISTS (
      SELECT 1 FROM others r WHERE r.name_key = p.name_key AND nr_candidato = figure_id
        AND r.aliased_state_key = p.aliased_state_key) THEN 'not_eligible'
    WHEN EXISTS (
      SELECT 1 FROM {latest_persons} r
      WHERE r.name_key = p.name_key AND nr_candidato = figure_id) THEN 'wrong_state'
    WHEN EXISTS (
      SELECT 1 FROM {latest_persons} r
      WHERE r.name_key = p.name_key AND r.aliased_state_key = p.aliased_state_key)
      THEN 'wrong_number'
    WHEN EXISTS (
      SELECT 1 FROM {latest_persons} r
      WHERE nr_candidato = figure_id AND r.aliased_state_key = p.aliased_state_key)
      THEN 'wrong_name'
    ELSE 'unknown'
  END AS reason
FROM {unlinked_profiles} p
