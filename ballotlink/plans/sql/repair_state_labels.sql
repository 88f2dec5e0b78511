WITH coded AS (
  SELECT row_id, district_id,
    CASE WHEN contains(ocd_id, 'ed:') THEN ocd_id[strpos(ocd_id, 'ed:') + 3:] END AS state_code
  FROM profiles
), found AS (
  SELECT *, (SELECT min(uf) FROM states WHERE lower(sigla) = state_code) AS uf FROM coded
), judged AS (
  SELECT *, coalesce({folded: uf} <> {folded: district_id}, false) AS repaired FROM found
)
SELECT row_id, state_code, if(repaired, uf, district_id) AS district_id, repaired FROM judged
