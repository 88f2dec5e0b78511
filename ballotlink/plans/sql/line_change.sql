CASE
  WHEN $1 IS NOT NULL AND sent IS NULL THEN 'added'
  WHEN $1 IS NOT NULL THEN if($1 IS DISTINCT FROM sent, 'edited', 'kept')
  WHEN sent IS NOT NULL AND count($1) OVER (PARTITION BY nr_cpf_candidato) > 0 THEN 'deleted'
  ELSE 'absent'
END
