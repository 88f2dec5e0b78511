WITH collected AS (
  SELECT *, [figure_name, figure_id, {place: district_id}] AS keys FROM profiles
), ambiguous AS (
  SELECT keys FROM collected GROUP BY keys HAVING count(*) > 1
), returned AS (
  SELECT *, [figure_name, figure_id, {place: district_id}] AS keys FROM reviews
), replacements AS (
  SELECT * FROM returned r SEMI JOIN ambiguous a ON r.keys IS NOT DISTINCT FROM a.keys
  QUALIFY sheet = max(sheet) OVER (PARTITION BY keys)
), merged AS (
  SELECT 'reviews' AS origin, row_id, {profile_columns}, keys FROM replacements
  UNION ALL
  SELECT 'profiles', row_id, {profile_columns}, keys
  FROM collected c ANTI JOIN replacements r ON c.keys IS NOT DISTINCT FROM r.keys
)
SELECT * EXCLUDE (keys), if(count(*) OVER (PARTITION BY keys) = 1, 'resolved', 'pending') AS status
FROM merged
