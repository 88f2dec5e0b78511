'$1' AS column_name,
count(*) - count($1) AS n_null,
count(*) FILTER ({trimmed: $1} = '') AS n_blank,
count(*) AS n_rows
