WITH keyed AS (
  SELECT *, {match_key: figure_name} AS name_key, {aliased_key: district_id} AS state_key
  FROM delivered
), screened AS (
  SELECT row_id, nr_cpf_candidato,
    EXISTS (SELECT 1 FROM {deny_list} b WHERE b.nr_cpf_candidato = d.nr_cpf_candidato) AS by_id,
    EXISTS (
      SELECT 1 FROM {deny_list} b
      WHERE b.nr_candidato = d.figure_id AND b.name_key = d.name_key
        AND b.aliased_state_key = d.state_key
    ) AS by_name,
    {is_latest_person: d.nr_cpf_candidato} AS also_eligible
  FROM keyed d
)
SELECT * FROM screened WHERE by_id OR by_name
