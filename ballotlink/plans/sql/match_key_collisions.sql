WITH sized AS (
  SELECT *, count(nr_candidato) OVER (PARTITION BY name_key, state_key, nr_candidato) AS sharing
  FROM {latest_persons} WHERE name_key IS NOT NULL AND state_key IS NOT NULL
)
SELECT name_key, state_key, count(*) AS persons, count(DISTINCT nm_candidato) AS spellings,
  min(nr_cpf_candidato) AS least_id, count(*) FILTER (sharing > 1) AS inseparable
FROM sized GROUP BY name_key, state_key HAVING count(*) > 1
