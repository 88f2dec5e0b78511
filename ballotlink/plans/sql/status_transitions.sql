WITH standings AS (
  SELECT snapshot_label, nr_cpf_candidato,
    if(count(*) > 1, 'repeated', coalesce(min(ds_situacao_candidatura), 'missing')) AS standing
  FROM registry WHERE nr_cpf_candidato IS NOT NULL GROUP BY ALL
), moves AS (
  SELECT from_label, to_label, nr_cpf_candidato,
    coalesce(min(standing) FILTER (snapshot_label = from_label), 'absent') AS from_status,
    coalesce(min(standing) FILTER (snapshot_label = to_label), 'absent') AS to_status
  FROM standings JOIN {snapshot_steps} ON snapshot_label IN (from_label, to_label)
  WHERE to_label IS NOT NULL GROUP BY from_label, to_label, nr_cpf_candidato
)
SELECT from_label, to_label, from_status, to_status, count(*) AS n_ids FROM moves GROUP BY ALL
