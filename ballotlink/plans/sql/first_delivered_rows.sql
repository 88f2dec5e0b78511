SELECT nr_cpf_candidato, {profile_columns} FROM delivered
WHERE nr_cpf_candidato IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nr_cpf_candidato ORDER BY row_id) = 1
