WITH kept AS (
  SELECT * FROM {initial_pairs}
  QUALIFY count(*) OVER (PARTITION BY nr_cpf_candidato) = 1
    OR contains(nome_urna, 'D''ULM')
    OR row_number() OVER (
      PARTITION BY nr_cpf_candidato, nome_urna
      ORDER BY source_rank DESC, source_id DESC, record_no DESC
    ) > 1
)
SELECT {profile_columns}, nr_cpf_candidato FROM kept
QUALIFY count(*) OVER (PARTITION BY nr_cpf_candidato) = 1
