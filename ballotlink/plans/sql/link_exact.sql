SELECT row_id, nr_cpf_candidato, figure_name AS name_x, nm_candidato AS name_y,
  coalesce(party, nm_partido) AS party,
  count(*) OVER (PARTITION BY row_id) AS persons_per_row,
  count(*) OVER (PARTITION BY nr_cpf_candidato) AS rows_per_person
FROM {keyed_profiles} p
JOIN {latest_persons} r
  ON figure_id IS NOT DISTINCT FROM nr_candidato
  AND p.place IS NOT DISTINCT FROM r.place
  AND p.office IS NOT DISTINCT FROM r.office
