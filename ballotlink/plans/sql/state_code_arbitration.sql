WITH heard AS (
  SELECT row_id, p.place AS label_place, {place: r.district_id} AS code_place,
    (SELECT min(l.place) FROM {latest_persons} l
      WHERE l.name_key = p.name_key AND nr_candidato = figure_id HAVING count(*) = 1) AS listed
  FROM {keyed_profiles} p JOIN {repair_state_labels} r USING (row_id)
)
SELECT row_id, label_place, code_place,
  CASE
    WHEN listed IS NULL THEN 'unknown'
    WHEN listed = code_place THEN 'code'
    WHEN listed = label_place THEN 'label'
    ELSE 'neither'
  END AS verdict
FROM heard WHERE label_place <> code_place
