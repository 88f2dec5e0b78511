WITH files AS (
  SELECT *,
    CASE
      WHEN NOT contains(file_name, 'csv') OR contains(file_name, 'ZZ') THEN 'excluded'
      WHEN file_id NOT IN (SELECT file_id FROM {file_lines}) THEN 'empty'
      WHEN file_id NOT IN (SELECT file_id FROM {usable_headers}) THEN 'bad_header'
      ELSE 'loaded'
    END AS status,
    (SELECT count(*) FROM {batch_file_ingest} i WHERE i.file_id = f.file_id) AS accepted,
    (SELECT count(*) - 1 FROM {file_lines} l WHERE l.file_id = f.file_id) AS records
  FROM batch_files f
)
SELECT file_id, file_name, status, accepted,
  if(status = 'loaded', records - accepted, 0) AS rejected,
  CASE WHEN status = 'loaded'
    THEN nullif(min(file_id) OVER (PARTITION BY status, file_text), file_id)
  END AS copy_of
FROM files
