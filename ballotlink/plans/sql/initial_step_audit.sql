WITH sizes AS (
  SELECT
    (SELECT count(*) FROM registry WHERE snapshot_label = '0309') AS listed,
    (SELECT count(*) FROM {eligible_rows} WHERE snapshot_label = '0309') AS eligible,
    (SELECT count(*) FROM {registry_prepare} WHERE snapshot_label = '0309') AS persons,
    (SELECT count(*) FROM profiles) + (SELECT count(*) FROM legacy_profiles)
      + (SELECT count(*) FROM late_profiles)
      + (SELECT count(*) FROM {batch_file_ingest}) AS received,
    (SELECT count(*) FROM {conform_batches}) AS stacked,
    (SELECT count(*) FROM {unquarantined_rows}) AS alone,
    (SELECT count(*) FROM {initial_pairs}) AS pairs,
    (SELECT count(*) FROM {initial_delivery}) AS resolved
), steps (step, rows_in, rows_out) AS (
  SELECT 'eligible', listed, eligible FROM sizes
  UNION ALL SELECT 'unique_id', eligible, persons FROM sizes
  UNION ALL SELECT 'conform', received, stacked FROM sizes
  UNION ALL SELECT 'quarantine', stacked, alone FROM sizes
  UNION ALL SELECT 'link', alone, pairs FROM sizes
  UNION ALL SELECT 'resolve', pairs, resolved FROM sizes
)
SELECT *, rows_in - rows_out AS rows_removed FROM steps
