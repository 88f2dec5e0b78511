SELECT page_key, count(DISTINCT [name_key, figure_id]) AS claimants, count(*) AS n_rows,
  count(DISTINCT party_id) AS n_parties, min(row_id) AS first_row_id
FROM {keyed_profiles} JOIN {canonical_urls} USING (row_id)
WHERE page_key IS NOT NULL
GROUP BY page_key HAVING claimants > 1
