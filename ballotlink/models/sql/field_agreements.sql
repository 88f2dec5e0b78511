-- The pairs from which the field weights are estimated, and the fields on which each agrees.
SELECT
  coalesce(p.name_key = r.name_key, false) AS name,
  coalesce(p.ballot_key = r.ballot_key, false) AS ballot_name,
  coalesce(p.place = r.place, false) AS place,
  coalesce(p.office = r.office, false) AS office
FROM {keyed_profiles} p JOIN {latest_persons} r ON figure_id = nr_candidato
