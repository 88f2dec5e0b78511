WITH backlog AS (
  SELECT *, row_number() OVER (ORDER BY {backlog_order}) AS line,
    {match_key: figure_name} AS name_key
  FROM {build_backlog}
), attempts AS (
  SELECT line, name_key, figure_id, 1 AS pass, {match_key: district_id} AS state_key FROM backlog
  UNION ALL
  SELECT line, name_key, figure_id, 2, {aliased_key: district_id} FROM backlog
), entries AS (
  SELECT name_key, nr_candidato AS figure_id, state_key, nr_cpf_candidato AS id, false AS barred
  FROM {latest_persons}
  UNION ALL
  SELECT name_key, nr_candidato, state_key, nr_cpf_candidato, true FROM {deny_list}
), hits AS (
  SELECT line, pass, id, barred FROM attempts JOIN entries USING (name_key, figure_id, state_key)
  QUALIFY pass = min(pass) OVER (PARTITION BY line)
), per_line AS (
  SELECT line, min(pass) AS match_pass, bool_or(barred) AS denied,
    CASE WHEN count(*) = 1 AND NOT bool_or(barred) THEN min(id) END AS id
  FROM hits GROUP BY line
), per_person AS (
  SELECT id, count(DISTINCT [url]) AS urls
  FROM hits JOIN backlog USING (line) WHERE NOT barred GROUP BY id
)
SELECT {backlog_columns},
  CASE
    WHEN denied THEN 'denied'
    WHEN match_pass IS NULL THEN 'unmatched'
    WHEN urls = 1 AND NOT {is_delivered: per_line.id} THEN 'matched'
    ELSE 'review'
  END AS outcome,
  match_pass, per_line.id AS nr_cpf_candidato
FROM backlog LEFT JOIN per_line USING (line) LEFT JOIN per_person USING (id)
