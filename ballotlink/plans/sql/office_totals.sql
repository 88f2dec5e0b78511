WITH offices AS (
  SELECT office_title, false AS is_total, count(DISTINCT [nr_cpf_candidato]) AS n_ids,
    count(*) AS n_rows
  FROM delivered GROUP BY office_title
)
SELECT * FROM offices
UNION ALL
SELECT 'Total', true, coalesce(sum(n_ids), 0)::BIGINT, coalesce(sum(n_rows), 0)::BIGINT FROM offices
