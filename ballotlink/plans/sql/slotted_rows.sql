SELECT *, [figure_id, district_id, office_title] AS slot,
  count(*) OVER (PARTITION BY figure_name, figure_id, office_title, district_id) > 1 AS quarantined
FROM {conform_batches}
