WITH undenied AS (
  SELECT *, row_number() OVER (ORDER BY {backlog_order}) AS line,
    {match_key: figure_name} AS name_key
  FROM {backlog_link} WHERE outcome <> 'denied'
), attempts AS (
  SELECT line, name_key, figure_id, 1 AS pass, {match_key: district_id} AS state_key FROM undenied
  UNION ALL
  SELECT line, name_key, figure_id, 2, {aliased_key: district_id} FROM undenied
), entries AS (
  SELECT name_key, nr_candidato AS figure_id, state_key, nr_cpf_candidato AS id, false AS barred
  FROM {latest_persons}
  UNION ALL
  SELECT name_key, nr_candidato, state_key, nr_cpf_candidato, true FROM {keyed_registry}
  WHERE snapshot_label = '1309' AND ds_situacao_candidatura = 'INAPTO'
), hits AS (
  SELECT line, id, barred FROM attempts JOIN entries USING (name_key, figure_id, state_key)
  QUALIFY pass = min(pass) OVER (PARTITION BY line)
), denials AS (
  SELECT line, count(*) AS n_entries,
    if(count(nullif(id, '00000000000')) > 0, 'repeated_id', 'no_id') AS cause
  FROM hits WHERE barred GROUP BY line
)
SELECT {backlog_columns}, outcome, nr_cpf_candidato, n_entries, cause
FROM undenied JOIN denials USING (line)
