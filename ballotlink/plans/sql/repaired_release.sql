WITH repaired AS (
  SELECT row_id, {profile_columns}, new_id AS id
  FROM delivered JOIN {repair_person_ids} USING (row_id)
), judged AS (
  SELECT *,
    CASE
      WHEN id IS NULL THEN 'unresolved'
      WHEN NOT {is_latest_person: id} THEN 'withdrawn'
      WHEN row_number() OVER (PARTITION BY id ORDER BY {is_placeholder: url}, row_id) = 1
        THEN 'released'
      ELSE 'duplicate'
    END AS fate,
    [coalesce('"' || replace(cell, '"', '""') || '"', 'NA') FOR cell IN [{profile_columns}, id]]
      AS cells
  FROM repaired
)
SELECT row_id, id AS nr_cpf_candidato, fate,
  if(fate = 'released', array_to_string(cells, ','), NULL) AS csv_record
FROM judged
