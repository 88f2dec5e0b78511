SELECT u.* REPLACE (coalesce(party, nm_partido) AS party), nr_cpf_candidato
FROM {unquarantined_rows} u
JOIN {registry_prepare}
  ON figure_id IS NOT DISTINCT FROM nr_candidato
  AND district_id IS NOT DISTINCT FROM place
  AND office_title IS NOT DISTINCT FROM office
WHERE snapshot_label = '0309'
