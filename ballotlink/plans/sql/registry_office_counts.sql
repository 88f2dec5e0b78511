WITH levels (level, snapshot_label, office, ds_cargo) AS (
  SELECT 'court_office', snapshot_label, office, ds_cargo FROM {registry_prepare}
  UNION ALL SELECT 'office', snapshot_label, office, NULL FROM {registry_prepare}
  UNION ALL SELECT 'total', snapshot_label, NULL, NULL FROM {registry_prepare}
)
SELECT *, count(*) AS persons FROM levels GROUP BY ALL
