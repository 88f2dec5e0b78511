-- Levenshtein distance in code points between the two texts of the list $1. DuckDB counts bytes,
-- so each distinct character is first written as a byte of its own.
list_transform([array_to_string(list_distinct(string_split($1[1] || $1[2], '')), '')],
  lambda letters: levenshtein(
    translate($1[1], letters, array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], '')),
    translate($1[2], letters, array_to_string([chr(n::INTEGER) FOR n IN range(1, 128)], ''))))[1]
