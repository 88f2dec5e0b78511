WITH groups (table_name, label, n_columns, size) AS (
  SELECT 'registry', snapshot_label, 10, count(*)
  FROM registry GROUP BY snapshot_label, nr_cpf_candidato
  UNION ALL SELECT 'reviews', sheet, 17, count(*) FROM reviews GROUP BY sheet, nr_cpf_candidato
  UNION ALL SELECT 'delivered', 'all', 13, count(*) FROM delivered GROUP BY nr_cpf_candidato
  UNION ALL SELECT 'corrections', 'all', 14, count(*) FROM corrections GROUP BY nr_cpf_candidato
  UNION ALL VALUES ('delivered', 'all', 13, 0), ('corrections', 'all', 14, 0)
)
SELECT table_name, label, sum(size)::BIGINT AS n_rows, n_columns,
  count(*) FILTER (size > 0) AS n_ids, max(size) AS largest_group, max(size) <= 1 AS is_unique
FROM groups GROUP BY table_name, label, n_columns
