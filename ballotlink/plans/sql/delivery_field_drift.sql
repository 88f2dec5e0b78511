WITH pairs AS (
  SELECT * FROM delivered JOIN {latest_persons} USING (nr_cpf_candidato)
), fields (row_id, field, delivered_value, registry_value) AS (
  SELECT row_id, 'name', figure_name, nm_candidato FROM pairs
  UNION ALL SELECT row_id, 'ballot_name', nome_urna, nm_urna_candidato FROM pairs
  UNION ALL SELECT row_id, 'number', figure_id, nr_candidato FROM pairs
  UNION ALL SELECT row_id, 'party', party, nm_partido FROM pairs
  UNION ALL SELECT row_id, 'place', {place: district_id}, place FROM pairs
  UNION ALL SELECT row_id, 'office', {office: office_title}, office FROM pairs
)
SELECT *,
  CASE
    WHEN delivered_value IS NULL OR registry_value IS NULL THEN 'missing'
    WHEN {match_key: delivered_value} = {match_key: registry_value} THEN 'spelling'
    ELSE 'different'
  END AS kind
FROM fields WHERE delivered_value IS DISTINCT FROM registry_value
