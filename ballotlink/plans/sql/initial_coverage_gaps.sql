SELECT nr_cpf_candidato, nm_ue, nm_candidato, nm_urna_candidato, ds_cargo, nr_candidato
FROM {registry_prepare}
ANTI JOIN {conform_batches}
  ON figure_id IS NOT DISTINCT FROM nr_candidato
  AND district_id IS NOT DISTINCT FROM place
  AND office_title IS NOT DISTINCT FROM office
WHERE snapshot_label = '0309'
