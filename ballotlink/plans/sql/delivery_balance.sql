WITH counts AS (
  SELECT snapshot_label,
    count(DISTINCT p.nr_cpf_candidato) AS persons,
    count(d.row_id) AS retained_rows,
    count(DISTINCT d.nr_cpf_candidato) AS covered_persons
  FROM (SELECT DISTINCT snapshot_label FROM registry)
  LEFT JOIN {registry_prepare} p USING (snapshot_label)
  LEFT JOIN delivered d ON d.nr_cpf_candidato = p.nr_cpf_candidato
  GROUP BY snapshot_label
)
SELECT snapshot_label, persons, retained_rows,
  (SELECT count(*) FROM delivered) - retained_rows AS withdrawn_rows,
  covered_persons, persons - covered_persons AS missing_persons
FROM counts
