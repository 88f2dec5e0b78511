SELECT file_id, record_no, separator,
  {cell: district_id}, {cell: ocd_id}, {cell: district_type}, {cell: office_title},
  {cell: figure_name}, {cell: nome_urna}, {cell: figure_id}, {cell: party_id}, {cell: url},
  {cell: district_name}, {cell: party}
FROM {file_lines} JOIN {usable_headers} USING (file_id)
WHERE record_no > 0 AND len(cells) = len(names)
