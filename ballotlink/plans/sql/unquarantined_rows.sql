SELECT * FROM {conform_batches}
QUALIFY count(*) OVER (PARTITION BY figure_name, figure_id, office_title, district_id) = 1
