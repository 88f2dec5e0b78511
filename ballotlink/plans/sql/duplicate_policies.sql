WITH sized AS (
  SELECT row_id, {is_placeholder: url} AS placeholder,
    count(*) OVER candidate AS dup,
    row_number() OVER (candidate ORDER BY row_id) AS position,
    bool_or(NOT {is_placeholder: url}) OVER candidate AS has_page
  FROM {keyed_profiles}
  WINDOW candidate AS (PARTITION BY figure_name, figure_id, office, place)
)
SELECT row_id, dup, dup = 1 AS drop_all, position = 1 AS keep_first, position < dup AS all_but_last,
  NOT (placeholder AND has_page AND dup = 2) AS prune_pairs,
  NOT (placeholder AND has_page) AS prune_all
FROM sized
