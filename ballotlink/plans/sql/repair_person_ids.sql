WITH keyed AS (
  SELECT row_id, nr_cpf_candidato AS old_id, figure_id, {match_key: figure_name} AS name_key,
    {aliased_key: district_id} AS state_key
  FROM delivered
), proposed AS (
  SELECT row_id, old_id,
    (SELECT nr_cpf_candidato FROM {latest_persons}
      WHERE regexp_full_match(old_id, '[0-9]{1,10}') AND nr_cpf_candidato = lpad(old_id, 11, '0')
        AND nr_candidato = figure_id) AS padded,
    (SELECT min(nr_cpf_candidato) FROM {latest_persons} p
      WHERE p.name_key = k.name_key AND nr_candidato = figure_id AND aliased_state_key = k.state_key
      HAVING count(*) = 1) AS linked
  FROM keyed k
)
SELECT row_id, old_id, coalesce(padded, linked, nullif(old_id, '00000000000')) AS new_id,
  CASE
    WHEN new_id IS NOT DISTINCT FROM old_id THEN NULL
    WHEN new_id IS NULL THEN 'withheld'
    WHEN padded IS NOT NULL THEN 'lost_zeros'
    WHEN old_id IS NULL THEN 'missing'
    WHEN {is_latest_person: old_id} THEN 'other_person'
    ELSE 'unknown'
  END AS fault
FROM proposed
