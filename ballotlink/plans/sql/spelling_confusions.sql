WITH confirmed AS (
  SELECT profile_row_id, registry_row_id FROM match_labels WHERE is_match
  EXCEPT SELECT profile_row_id, registry_row_id FROM match_labels WHERE NOT is_match
), names AS (
  SELECT profile_row_id, registry_row_id,
    regexp_replace({folded: lower(nm_candidato)}, '[{white_space}]', '', 'g') AS a,
    regexp_replace({folded: lower(figure_name)}, '[{white_space}]', '', 'g') AS b
  FROM confirmed
  JOIN profiles p ON p.row_id = profile_row_id JOIN registry r ON r.row_id = registry_row_id
), positions AS (
  SELECT *, unnest(range(1, greatest(length(a), length(b)) + 1)) AS i FROM names WHERE a <> b
), edits AS (
  SELECT DISTINCT profile_row_id, registry_row_id,
    substr(a, i, from_a) AS registry_char, substr(b, i, from_b) AS profile_char
  FROM positions JOIN (VALUES (1, 1), (1, 0), (0, 1)) cuts(from_a, from_b)
    ON left(a, i - 1) = left(b, i - 1) AND substr(a, i + from_a) = substr(b, i + from_b)
)
SELECT registry_char, profile_char, count(*) AS n_pairs FROM edits GROUP BY ALL
