SELECT row_id, 'missing_name' AS rule FROM profiles
WHERE figure_name IS NULL OR {trimmed: figure_name} = ''
UNION ALL
SELECT row_id, 'bad_number' FROM profiles
WHERE figure_id IS NULL OR NOT regexp_full_match(figure_id, '[0-9]+')
UNION ALL
SELECT row_id, 'bad_url' FROM profiles
WHERE NOT {is_placeholder: url} AND (regexp_matches(url, '[{white_space}]')
  OR NOT (starts_with(url, 'http://') OR starts_with(url, 'https://')))
UNION ALL
SELECT row_id, 'unknown_party' FROM profiles ANTI JOIN parties USING (party_id)
UNION ALL
SELECT row_id, 'unknown_code' FROM profiles ANTI JOIN districts USING (ocd_id)
UNION ALL
SELECT row_id, 'state_mismatch' FROM {keyed_profiles} JOIN districts USING (ocd_id)
GROUP BY row_id HAVING bool_and(place <> {place: state})
