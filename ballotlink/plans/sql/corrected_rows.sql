SELECT nr_cpf_candidato, {profile_columns}, row_id AS correction_row_id FROM corrections
WHERE nr_cpf_candidato IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY nr_cpf_candidato ORDER BY corrected_at DESC NULLS LAST, row_id DESC) = 1
UNION ALL
SELECT *, NULL FROM {first_delivered_rows} ANTI JOIN corrections USING (nr_cpf_candidato)
