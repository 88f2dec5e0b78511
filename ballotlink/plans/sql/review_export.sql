WITH cases AS (
  SELECT *, [{match_key: figure_name}, figure_id, {aliased_key: district_id}] AS keys
  FROM {backlog_link} WHERE outcome = 'review'
)
SELECT sha256(to_json(keys)::VARCHAR) AS case_id, {backlog_columns}, nr_cpf_candidato,
  count(*) OVER (PARTITION BY keys) AS dup,
  CASE
    WHEN nr_cpf_candidato IS NULL THEN 'several_persons'
    WHEN {is_delivered: cases.nr_cpf_candidato} THEN 'already_delivered'
    ELSE 'several_urls'
  END AS reason,
  NULL::VARCHAR AS correcao
FROM cases
