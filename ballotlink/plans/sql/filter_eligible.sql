SELECT row_id, snapshot_label, nr_cpf_candidato,
  CASE
    WHEN ds_situacao_candidatura IS NULL THEN 'no_status'
    WHEN ds_situacao_candidatura = 'INAPTO' THEN 'ruled_out'
    WHEN ds_cargo IS NULL THEN 'no_office'
    WHEN row_id NOT IN (SELECT row_id FROM {eligible_rows}) THEN 'excluded_office'
    WHEN nr_cpf_candidato IS NULL THEN 'no_id'
    WHEN NOT EXISTS (
      SELECT 1 FROM {registry_prepare} p
      WHERE p.snapshot_label = r.snapshot_label AND p.nr_cpf_candidato = r.nr_cpf_candidato)
      THEN 'repeated_id'
    ELSE 'person'
  END AS standing
FROM registry r
