WITH holders AS (
  SELECT * FROM {registry_prepare}
  QUALIFY count(*) OVER (PARTITION BY snapshot_label, place, office, nr_candidato) = 1
)
SELECT place, office, nr_candidato,
  a.nr_cpf_candidato AS old_id, a.nm_candidato AS old_name,
  b.nr_cpf_candidato AS new_id, b.nm_candidato AS new_name,
  {is_delivered: a.nr_cpf_candidato} AS old_delivered,
  {is_delivered: b.nr_cpf_candidato} AS new_delivered
FROM holders a JOIN holders b USING (place, office, nr_candidato)
WHERE a.snapshot_label = '0309' AND b.snapshot_label = '1309'
  AND a.nr_cpf_candidato <> b.nr_cpf_candidato
