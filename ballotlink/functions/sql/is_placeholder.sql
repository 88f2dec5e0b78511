($1 IS NULL OR lower($1) = 'ne')
