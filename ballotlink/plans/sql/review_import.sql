SELECT row_id, sheet, nr_cpf_candidato, url,
  CASE WHEN isfinite(dup) AND dup = floor(dup) THEN dup::HUGEINT::VARCHAR END AS dup_text,
  CASE
    WHEN nr_cpf_candidato IS NULL OR NOT regexp_full_match(nr_cpf_candidato, '[0-9]{11}')
      THEN 'bad_id'
    WHEN NOT EXISTS (
      SELECT 1 FROM {registry_prepare} p
      WHERE p.snapshot_label = r.sheet AND p.nr_cpf_candidato = r.nr_cpf_candidato)
      THEN 'unknown_id'
    WHEN dup IS DISTINCT FROM 1 OR count(*) OVER (PARTITION BY sheet, nr_cpf_candidato) > 1
      THEN 'open'
    ELSE 'settled'
  END AS verdict
FROM reviews r
