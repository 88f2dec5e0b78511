SELECT {match_key: figure_name} AS name_key, {aliased_key: district_id} AS state_key,
  {backlog_columns}
FROM {backlog_link}
WHERE outcome = 'unmatched'
QUALIFY row_number() OVER (
  PARTITION BY name_key, state_key, figure_id, url ORDER BY {backlog_order}) = 1
