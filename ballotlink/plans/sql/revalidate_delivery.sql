SELECT row_id, nr_cpf_candidato, figure_id,
  CASE
    WHEN {is_latest_person: d.nr_cpf_candidato} THEN 'sim'
    WHEN figure_id IS NOT NULL THEN 'não'
  END AS registered
FROM delivered d
