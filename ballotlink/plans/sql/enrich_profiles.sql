WITH filled AS (
  SELECT row_id,
    coalesce(p.ocd_id, d.ocd_id) AS ocd_id,
    coalesce(p.district_type, d.district_type) AS district_type,
    coalesce(p.party, (
      SELECT min(l.party) FROM parties l WHERE l.party_id IS NOT DISTINCT FROM p.party_id
    )) AS party,
    list_count([p.ocd_id, p.district_type, p.party]) AS present
  FROM {keyed_profiles} p
  LEFT JOIN districts d ON place = {place: d.state} AND office = {office: d.title}
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY d.ocd_id, d.district_type) = 1
)
SELECT * EXCLUDE (present),
  (list_count([ocd_id, district_type, party]) - present)::INTEGER AS n_filled
FROM filled
