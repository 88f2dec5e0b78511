-- The numbers that the distinct counts of the registry estimate.
SELECT
  ['snapshot_office', 'snapshot', 'office', 'total'][1 + grouping(snapshot_label, ds_cargo)]
    AS level,
  snapshot_label, ds_cargo, count(*) AS n_rows,
  count(DISTINCT nr_cpf_candidato) AS ids, count(DISTINCT nm_candidato) AS names
FROM registry GROUP BY CUBE (snapshot_label, ds_cargo) HAVING count(*) > 0
