WITH covering AS (
  SELECT nr_cpf_candidato AS id, [{match_key: figure_name}, {aliased_key: district_id}] AS keys
  FROM (FROM delivered UNION ALL BY NAME FROM corrections)
  WHERE NOT {is_placeholder: url}
)
SELECT nr_cpf_candidato, nr_candidato, nm_candidato, nm_urna_candidato, nm_ue, ds_cargo, name_key,
  aliased_state_key AS state_key
FROM {latest_persons}
WHERE NOT EXISTS (SELECT 1 FROM covering WHERE id = nr_cpf_candidato)
  AND NOT EXISTS (
    SELECT 1 FROM covering WHERE keys IS NOT DISTINCT FROM [name_key, aliased_state_key])
