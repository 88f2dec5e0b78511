WITH recovered AS (
  SELECT 'linked' AS origin, {backlog_columns}, nr_cpf_candidato
  FROM {backlog_link} WHERE outcome = 'matched'
  QUALIFY row_number() OVER (PARTITION BY nr_cpf_candidato ORDER BY {backlog_order}) = 1
  UNION ALL
  SELECT 'review', {backlog_columns}, nr_cpf_candidato
  FROM reviews r
  WHERE sheet = '1309'
    AND nr_cpf_candidato IN (SELECT nr_cpf_candidato FROM {backlog_link} WHERE outcome = 'review')
    AND NOT {is_delivered: r.nr_cpf_candidato}
  QUALIFY count(*) OVER (PARTITION BY nr_cpf_candidato) = 1
)
SELECT 'previous' AS origin, {profile_columns}, nr_cpf_candidato
FROM delivered d WHERE {is_latest_person: d.nr_cpf_candidato}
UNION ALL
SELECT origin, {backlog_columns}, NULL,
  (SELECT min(party) FROM parties p WHERE p.party_id IS NOT DISTINCT FROM r.party_id),
  nr_cpf_candidato
FROM recovered r
