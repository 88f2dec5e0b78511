SELECT row_id, nr_cpf_candidato,
  count(nr_cpf_candidato) OVER (PARTITION BY row_id) AS n_persons,
  figure_name = nm_candidato AS same_spelling
FROM {keyed_profiles} p
LEFT JOIN {latest_persons} r
  ON p.name_key = r.name_key AND figure_id = nr_candidato
  AND p.aliased_state_key = r.aliased_state_key
