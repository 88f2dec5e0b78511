-- The links of the table $1, and those that the next pass adds to them.
(
  SELECT * FROM $1
  UNION ALL
  SELECT row_id, min(id), pass FROM candidates
  WHERE pass = right('$1', 1)::INTEGER + 1
    AND row_id NOT IN (SELECT row_id FROM $1) AND id NOT IN (SELECT id FROM $1)
  GROUP BY row_id, pass HAVING count(*) = 1
)
