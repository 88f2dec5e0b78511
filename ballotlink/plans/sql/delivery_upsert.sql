SELECT nr_cpf_candidato, {profile_columns},
  CASE
    WHEN correction_row_id IS NULL THEN 'kept'
    WHEN {is_delivered: c.nr_cpf_candidato} THEN 'updated'
    ELSE 'inserted'
  END AS action
FROM {corrected_rows} c
WHERE {is_latest_person: c.nr_cpf_candidato}
