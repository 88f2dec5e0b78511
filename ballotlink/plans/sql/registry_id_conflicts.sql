SELECT snapshot_label, nr_cpf_candidato, count(*) AS n_rows,
  count(DISTINCT [name_key]) AS n_names,
  count(DISTINCT [ds_situacao_candidatura]) AS n_statuses,
  count(DISTINCT [nr_candidato, nm_candidato, nm_urna_candidato, nm_ue, ds_cargo, nm_partido,
    ds_situacao_candidatura]) AS n_variants,
  CASE
    WHEN n_variants = 1 THEN 'copies'
    WHEN n_names > 1 THEN 'different_people'
    WHEN n_statuses > 1 THEN 'status_clash'
    ELSE 'other'
  END AS kind
FROM {keyed_registry}
WHERE nr_cpf_candidato IS NOT NULL
GROUP BY snapshot_label, nr_cpf_candidato HAVING count(*) > 1
