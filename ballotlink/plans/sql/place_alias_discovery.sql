WITH sole AS (
  SELECT p.state_key AS label_key, r.state_key AS registry_key
  FROM {keyed_profiles} p
  JOIN {latest_persons} r ON p.name_key = r.name_key AND figure_id = nr_candidato
  QUALIFY count(*) OVER (PARTITION BY row_id) = 1
), votes AS (
  SELECT label_key, registry_key, count(*) AS support,
    (sum(count(*)) OVER (PARTITION BY label_key))::BIGINT AS witnesses
  FROM sole WHERE label_key IS NOT NULL AND registry_key IS NOT NULL
  GROUP BY label_key, registry_key
)
SELECT * FROM votes WHERE registry_key <> label_key AND support >= 2 AND 2 * support > witnesses
