SELECT * FROM {keyed_registry}
WHERE snapshot_label = '1309' AND ds_situacao_candidatura = 'INAPTO'
  AND nr_cpf_candidato IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY nr_cpf_candidato) = 1
