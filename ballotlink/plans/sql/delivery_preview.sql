SELECT (row_number() OVER (ORDER BY row_id))::INTEGER AS position, * FROM delivered
ORDER BY row_id LIMIT 6
