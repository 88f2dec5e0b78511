WITH RECURSIVE ties AS (
  SELECT row_id, [name_key, figure_id, place] AS tie FROM {keyed_profiles}
  WHERE name_key || figure_id || place IS NOT NULL
  UNION ALL
  SELECT row_id, [page_key] FROM {canonical_urls} WHERE page_key IS NOT NULL
), edges AS (
  SELECT DISTINCT a.row_id AS source, b.row_id AS target FROM ties a JOIN ties b USING (tie)
), reached (origin, row_id) AS (
  SELECT row_id, row_id FROM profiles
  UNION
  SELECT origin, target FROM reached JOIN edges ON source = row_id WHERE target > origin
)
SELECT row_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY row_id
