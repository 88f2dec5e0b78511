-- Each text column of the table $1 with the distinct keys of its values; a row of nulls is added
-- so that the columns of an empty table are listed too.
(
  SELECT '$1' AS table_name, column_name,
    list_distinct(list(nullif({match_key: value}, ''))) AS keys
  FROM (SELECT * FROM $1 UNION ALL BY NAME SELECT 0 AS row_id)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
  GROUP BY column_name
)
