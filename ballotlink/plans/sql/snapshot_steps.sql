-- Each snapshot with the one after it; the newest has no to_label.
SELECT snapshot_label AS from_label,
  lead(snapshot_label) OVER (ORDER BY snapshot_label) AS to_label,
  row_number() OVER (ORDER BY snapshot_label) AS step
FROM (SELECT DISTINCT snapshot_label FROM registry)
