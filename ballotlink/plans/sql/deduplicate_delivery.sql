WITH pruned AS (
  SELECT row_id, nr_cpf_candidato, name_key,
    {is_placeholder: url} AND bool_or(NOT {is_placeholder: url}) OVER same AS needless
  FROM (SELECT *, {match_key: figure_name} AS name_key FROM delivered)
  WINDOW same AS (PARTITION BY nr_cpf_candidato, name_key)
)
SELECT row_id, nr_cpf_candidato,
  CASE
    WHEN nullif(nr_cpf_candidato, '00000000000') IS NULL THEN NULL
    WHEN needless THEN 'prune_all'
    WHEN row_id > min(row_id) OVER (PARTITION BY nr_cpf_candidato, name_key, needless)
      THEN 'keep_first'
  END AS removed_by
FROM pruned
