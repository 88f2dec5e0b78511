WITH pairs AS (
  SELECT source_rank, source_id, record_no, nr_cpf_candidato AS old_id, nome_urna,
    ' ' || array_to_string({words: figure_name}, ' ') || ' ' AS name,
    count(*) OVER (PARTITION BY nr_cpf_candidato) > 1 AS conflicting
  FROM {initial_pairs}
), rules AS (
  SELECT row_id AS rule_row_id, nr_cpf_candidato AS id,
    ' ' || array_to_string({words: figure_name}, ' ') || ' ' AS phrase
  FROM corrections WHERE nr_cpf_candidato IS NOT NULL AND {trimmed: figure_name} <> ''
), rewritten AS (
  SELECT pairs.*, coalesce(id, old_id) AS new_id, rule_row_id
  FROM pairs LEFT JOIN rules ON conflicting AND contains(name, phrase)
  QUALIFY row_number() OVER (
    PARTITION BY source_rank, source_id, record_no, old_id ORDER BY rule_row_id DESC) = 1
), judged AS (
  SELECT source_rank, source_id, record_no, old_id, new_id, rule_row_id, conflicting,
    NOT conflicting OR coalesce(contains(nome_urna, 'D''ULM'), false) OR row_number() OVER (
      PARTITION BY conflicting, new_id, nome_urna
      ORDER BY source_rank DESC, source_id DESC, record_no DESC, old_id DESC) > 1 AS kept
  FROM rewritten
)
SELECT *, kept AND count(*) FILTER (kept) OVER (PARTITION BY new_id) = 1 AS is_delivered FROM judged
