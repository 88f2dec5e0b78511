WITH present AS (
  SELECT * EXCLUDE (row_id, nm_ue, snapshot_label)
  FROM registry JOIN {snapshot_steps} ON snapshot_label = from_label
  WHERE nr_cpf_candidato IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY snapshot_label, nr_cpf_candidato) = 1
), runs AS (
  SELECT *, step - row_number() OVER (
    PARTITION BY nr_cpf_candidato, nr_candidato, nm_candidato, nm_urna_candidato, ds_cargo,
      nm_partido, ds_situacao_candidatura
    ORDER BY step) AS run
  FROM present
), versions AS (
  SELECT run, nr_cpf_candidato, min(from_label) AS valid_from,
    arg_max_null(to_label, step) AS valid_to, nr_candidato, nm_candidato, nm_urna_candidato,
    ds_cargo, nm_partido, ds_situacao_candidatura
  FROM runs GROUP BY ALL
)
SELECT * EXCLUDE (run) FROM versions
