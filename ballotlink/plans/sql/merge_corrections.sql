WITH persons AS (
  SELECT nr_cpf_candidato AS id, [name_key, nr_candidato, aliased_state_key] AS keys
  FROM {latest_persons}
), written AS (
  SELECT *, [{match_key: figure_name}, figure_id, {aliased_key: district_id}] AS own_keys
  FROM corrections
), placed AS (
  SELECT *, coalesce(
    (SELECT id FROM persons WHERE id = nr_cpf_candidato),
    (SELECT min(id) FROM persons WHERE keys = own_keys AND list_count(keys) = 3 HAVING count(*) = 1)
  ) AS id
  FROM written
), usable AS (
  SELECT placed.*, coalesce(keys, own_keys) AS keys FROM placed LEFT JOIN persons USING (id)
  WHERE id IS NOT NULL OR list_count(own_keys) = 3
)
SELECT 'corrections' AS origin, row_id, {profile_columns},
  coalesce(id, nr_cpf_candidato) AS nr_cpf_candidato
FROM usable
QUALIFY row_number() OVER (
  PARTITION BY id, keys ORDER BY corrected_at DESC NULLS LAST, row_id DESC) = 1
UNION ALL
SELECT 'profiles', row_id, {profile_columns}, NULL
FROM {keyed_profiles} ANTI JOIN (SELECT unnest([keys, own_keys]) AS keys FROM usable)
  ON keys[1] = name_key AND keys[2] = figure_id AND keys[3] = aliased_state_key
