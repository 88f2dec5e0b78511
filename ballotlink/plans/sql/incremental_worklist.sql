WITH served AS (
  SELECT {place: district_id} AS place, figure_id FROM delivered
), leftovers AS (
  SELECT row_id, {profile_columns}
  FROM {keyed_profiles} p JOIN {split_duplicates} USING (row_id)
  WHERE (quarantined OR NOT EXISTS (
      SELECT 1 FROM served s
      WHERE s.place IS NOT DISTINCT FROM p.place AND s.figure_id IS NOT DISTINCT FROM p.figure_id))
    AND NOT EXISTS (
      SELECT 1 FROM corrections c WHERE c.figure_name IS NOT DISTINCT FROM p.figure_name)
  QUALIFY row_number() OVER (PARTITION BY figure_name, figure_id, url, place ORDER BY row_id) = 1
), open_persons AS (
  SELECT * FROM {registry_prepare} r
  WHERE snapshot_label = '1209' AND NOT {is_delivered: r.nr_cpf_candidato}
), linked AS (
  SELECT *, (
    SELECT min(nr_cpf_candidato) FROM open_persons
    WHERE nm_candidato IS NOT DISTINCT FROM figure_name
      AND nr_candidato IS NOT DISTINCT FROM figure_id
      AND nm_urna_candidato IS NOT DISTINCT FROM nome_urna
  ) AS nr_cpf_candidato
  FROM leftovers
), sized AS (
  SELECT *,
    nullif(count(nr_cpf_candidato) OVER person, 0) AS dup,
    count(*) FILTER ({is_placeholder: url}) OVER person AS placeholders
  FROM linked WINDOW person AS (PARTITION BY nr_cpf_candidato)
)
SELECT * EXCLUDE (placeholders),
  CASE WHEN dup IS NULL THEN 'unmatched' WHEN dup = 1 THEN 'ready' ELSE 'review' END AS status
FROM sized
WHERE dup IS DISTINCT FROM 2 OR placeholders <> 1 OR NOT {is_placeholder: url}
