SELECT nr_cpf_candidato, nm_candidato,
  count(*) FILTER (quarantined) AS quarantined_rows,
  count(DISTINCT {page_key: url}) FILTER (quarantined) AS pages,
  count(*) FILTER (NOT quarantined) AS other_rows
FROM {registry_prepare}
JOIN {slotted_rows} ON slot IS NOT DISTINCT FROM [nr_candidato, place, office]
WHERE snapshot_label = '0309'
GROUP BY nr_cpf_candidato, nm_candidato HAVING quarantined_rows > 0
