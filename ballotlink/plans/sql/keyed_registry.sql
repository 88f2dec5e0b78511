SELECT *,
  {match_key: nm_candidato} AS name_key,
  {match_key: nm_ue} AS state_key,
  {aliased_key: nm_ue} AS aliased_state_key,
  {place: nm_ue} AS place,
  {office: ds_cargo} AS office
FROM registry
