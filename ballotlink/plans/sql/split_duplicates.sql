SELECT row_id,
  concat_ws('_', coalesce(figure_name, 'NA'), coalesce(figure_id, 'NA'), coalesce(office, 'NA'),
    coalesce(place, 'NA')) AS identity_text,
  count(*) OVER (PARTITION BY figure_name, figure_id, office, place) > 1 AS quarantined
FROM {keyed_profiles}
