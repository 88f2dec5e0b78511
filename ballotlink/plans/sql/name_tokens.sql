WITH names AS (
  SELECT nr_cpf_candidato, {folded: lower(nm_candidato)} AS name FROM {latest_persons}
), tokens AS (
  SELECT nr_cpf_candidato, unnest({words: name}) AS token,
    generate_subscripts({words: name}, 1) AS position
  FROM names
)
SELECT token, count(*) AS occurrences, count(DISTINCT nr_cpf_candidato) AS persons,
  count(*) FILTER (position = 1) AS as_first,
  ln((SELECT count(*) FROM names) / count(DISTINCT nr_cpf_candidato)) AS weight
FROM tokens GROUP BY token
