SELECT *,
  {match_key: figure_name} AS name_key,
  {match_key: nome_urna} AS ballot_key,
  {match_key: district_id} AS state_key,
  {aliased_key: district_id} AS aliased_state_key,
  {place: district_id} AS place,
  {office: office_title} AS office
FROM profiles
