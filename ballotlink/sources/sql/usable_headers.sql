SELECT file_id, cells AS names
FROM {file_lines}
WHERE record_no = 0
  AND list_unique(cells) = len(cells)
  AND list_has_all(cells, ['figure_name', 'figure_id', 'url'])
