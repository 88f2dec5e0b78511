WITH p AS (
  SELECT row_id, figure_id AS number, place, unnest(range(8)) AS n_steps,
    unnest({key_steps: figure_name}) AS name
  FROM {keyed_profiles}
), r AS (
  SELECT nr_cpf_candidato, nr_candidato AS number, place, unnest(range(8)) AS n_steps,
    unnest({key_steps: nm_candidato}) AS name
  FROM {latest_persons}
), hits AS (
  SELECT *, count(*) OVER (PARTITION BY n_steps, row_id) AS persons
  FROM p JOIN r USING (n_steps, name, number, place)
)
SELECT n_steps::INTEGER AS n_steps, count(DISTINCT row_id) AS linked_rows,
  count(DISTINCT row_id) FILTER (persons > 1) AS ambiguous_rows,
  count(DISTINCT nr_cpf_candidato) AS linked_persons
FROM range(8) steps(n_steps) LEFT JOIN hits USING (n_steps) GROUP BY steps.n_steps
