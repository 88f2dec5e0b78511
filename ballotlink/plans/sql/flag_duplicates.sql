SELECT row_id, count(*) OVER person AS dup,
  row_id > min(row_id) OVER person AS seen_earlier,
  row_id < max(row_id) OVER person AS seen_later,
  count(*) OVER person > 1 AS is_duplicate
FROM registry WINDOW person AS (PARTITION BY snapshot_label, nr_cpf_candidato)
