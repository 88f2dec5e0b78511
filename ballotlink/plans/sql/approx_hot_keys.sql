WITH cells (column_name, value) AS (
  SELECT 'nr_cpf_candidato', nr_cpf_candidato FROM registry
  UNION ALL SELECT 'nr_candidato', nr_candidato FROM registry
  UNION ALL SELECT 'nm_ue', nm_ue FROM registry
  UNION ALL SELECT 'figure_name', figure_name FROM profiles
  UNION ALL SELECT 'figure_id', figure_id FROM profiles
  UNION ALL SELECT 'url', url FROM profiles
)
SELECT column_name, value, count(*) AS approx_rows FROM cells GROUP BY column_name, value
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY column_name)
