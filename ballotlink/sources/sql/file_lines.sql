-- Every non-empty line of the chosen files; the header has record_no 0, a broken line no cells.
WITH texts AS (
  SELECT file_id, file_name,
    regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
      .list_filter(lambda line: line <> '') AS lines
  FROM batch_files
  WHERE contains(file_name, 'csv') AND NOT contains(file_name, 'ZZ')
), numbered AS (
  SELECT file_id, file_name,
    if(contains(lines[1], ';'), ';', ',') AS separator,
    unnest(lines) AS line,
    unnest(range(len(lines)))::INTEGER AS record_no
  FROM texts
), patterns AS (
  SELECT *, '("(?:[^"]|"")*"|[^"' || separator || ']*)' || separator AS field FROM numbered
)
SELECT file_id, file_name, record_no, separator,
  CASE WHEN regexp_full_match(line || separator, '(?:' || field || ')*') THEN
    regexp_extract_all(line || separator, field, 1)
      .list_transform(lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell))
  END AS cells
FROM patterns
