WITH a AS (
  SELECT * FROM {registry_prepare} JOIN {snapshot_steps} ON snapshot_label = from_label
  WHERE to_label IS NOT NULL
), b AS (
  SELECT * FROM {registry_prepare} JOIN {snapshot_steps} ON snapshot_label = to_label
), compared AS (
  SELECT from_label, to_label, nr_cpf_candidato,
    CASE WHEN a.step IS NULL THEN 'added' WHEN b.step IS NULL THEN 'removed' ELSE 'changed' END
      AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
      {name_if_changed: nr_candidato}, {name_if_changed: nm_candidato},
      {name_if_changed: nm_urna_candidato}, {name_if_changed: place}, {name_if_changed: office},
      {name_if_changed: nm_partido}, {name_if_changed: ds_situacao_candidatura})
    END AS changed_columns
  FROM a FULL JOIN b USING (from_label, to_label, nr_cpf_candidato)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
