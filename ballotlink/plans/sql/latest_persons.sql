SELECT *,
  {match_key: nm_candidato} AS name_key,
  {match_key: nm_urna_candidato} AS ballot_key,
  {match_key: nm_ue} AS state_key,
  {aliased_key: nm_ue} AS aliased_state_key
FROM {registry_prepare}
WHERE snapshot_label = '1309'
