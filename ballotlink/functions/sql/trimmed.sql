regexp_replace($1, '^[{white_space}]+|[{white_space}]+$', '', 'g')
