WITH linked AS (
  SELECT * FROM {incremental_worklist} WHERE nr_cpf_candidato IS NOT NULL
), sheet AS (
  SELECT * FROM reviews WHERE sheet = '1209'
), additions AS (
  SELECT 'linked' AS origin, row_id, {profile_columns}, nr_cpf_candidato
  FROM linked ANTI JOIN sheet USING (nr_cpf_candidato) WHERE dup = 1
  UNION ALL
  SELECT 'review', row_id, {profile_columns}, nr_cpf_candidato
  FROM sheet SEMI JOIN linked USING (nr_cpf_candidato) WHERE dup = 1
  UNION ALL
  SELECT 'correction', row_id, {profile_columns}, nr_cpf_candidato FROM corrections
), stacked AS (
  SELECT * FROM additions a WHERE NOT {is_delivered: a.nr_cpf_candidato}
  QUALIFY count(*) OVER (PARTITION BY nr_cpf_candidato) = 1
  UNION ALL
  SELECT 'previous', row_id, {profile_columns}, nr_cpf_candidato FROM delivered
)
SELECT * FROM stacked
WHERE nr_cpf_candidato IN (
  SELECT nr_cpf_candidato FROM {registry_prepare} WHERE snapshot_label = '1209')
