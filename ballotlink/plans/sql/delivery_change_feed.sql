WITH differing AS (
  SELECT * EXCLUDE (action) FROM {delivery_upsert} EXCEPT SELECT * FROM {first_delivered_rows}
)
SELECT nr_cpf_candidato, if({is_delivered: d.nr_cpf_candidato}, 'update', 'insert') AS change,
  {profile_columns}
FROM differing d
UNION ALL
SELECT nr_cpf_candidato, 'delete', {profile_columns}
FROM {first_delivered_rows} ANTI JOIN {delivery_upsert} USING (nr_cpf_candidato)
