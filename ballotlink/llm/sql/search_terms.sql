unnest(regexp_extract_all({ascii_lower: $1}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))
