WITH gathered AS (
  SELECT {backlog_columns} FROM profiles p
  ANTI JOIN delivered d
    ON p.figure_id IS NOT DISTINCT FROM d.figure_id
    AND p.figure_name IS NOT DISTINCT FROM d.figure_name
    AND {place: p.district_id} IS NOT DISTINCT FROM {place: d.district_id}
  UNION ALL
  SELECT {backlog_columns} FROM reviews WHERE sheet = '1209' AND dup IS DISTINCT FROM 1
), normalised AS (
  SELECT DISTINCT
    * REPLACE ({place: district_id} AS district_id, {office: office_title} AS office_title)
  FROM gathered
), pruned AS (
  SELECT * FROM normalised
  QUALIFY NOT {is_placeholder: url}
    OR bool_and({is_placeholder: url}) OVER (PARTITION BY {candidacy_columns})
)
SELECT *, count(*) OVER (PARTITION BY {candidacy_columns}) AS dup FROM pruned
