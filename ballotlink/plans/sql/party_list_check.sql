WITH majorities AS (
  SELECT party_id, nm_partido AS registry_party, count(*) AS support,
    (sum(count(*)) OVER (PARTITION BY party_id))::BIGINT AS witnesses
  FROM profiles JOIN {link_normalized} USING (row_id) JOIN {latest_persons} USING (nr_cpf_candidato)
  WHERE n_persons = 1 AND party_id IS NOT NULL AND nm_partido IS NOT NULL
  GROUP BY party_id, nm_partido
  QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY count(*) DESC, nm_partido) = 1
), compared AS (
  SELECT *, (SELECT min(party) FROM parties l WHERE l.party_id = m.party_id) AS listed_party
  FROM majorities m
)
SELECT *,
  CASE
    WHEN listed_party IS NULL THEN 'unlisted'
    WHEN listed_party = registry_party THEN 'agrees'
    ELSE 'differs'
  END AS finding
FROM compared
