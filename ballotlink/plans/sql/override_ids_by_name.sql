WITH conflicts AS (
  SELECT row_id, nr_cpf_candidato AS old_id,
    ' ' || array_to_string({words: figure_name}, ' ') || ' ' AS name
  FROM delivered WHERE nr_cpf_candidato IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY nr_cpf_candidato) > 1
), rules AS (
  SELECT row_id AS rule_row_id, nr_cpf_candidato AS id,
    ' ' || array_to_string({words: figure_name}, ' ') || ' ' AS phrase
  FROM corrections WHERE nr_cpf_candidato IS NOT NULL AND {trimmed: figure_name} <> ''
)
SELECT row_id, old_id, coalesce(id, old_id) AS new_id, rule_row_id
FROM conflicts LEFT JOIN rules ON contains(name, phrase)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rule_row_id DESC) = 1
