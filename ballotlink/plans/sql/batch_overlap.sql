WITH identities AS (
  SELECT source_rank, [figure_name, figure_id, office_title, district_id] AS identity,
    list(url) FILTER (NOT {is_placeholder: url}) AS urls
  FROM {conform_batches} GROUP BY ALL
), ranks AS (
  SELECT r::INTEGER AS r, (SELECT count(*) FROM identities WHERE source_rank = r) AS size
  FROM range(1, 6) numbers(r)
), shared AS (
  SELECT a.source_rank AS rank_a, b.source_rank AS rank_b, count(*) AS in_both,
    count(*) FILTER (NOT list_has_any(a.urls, b.urls)) AS conflicting
  FROM identities a JOIN identities b ON a.identity IS NOT DISTINCT FROM b.identity
  GROUP BY ALL
)
SELECT a.r AS rank_a, b.r AS rank_b, a.size AS identities_a, b.size AS identities_b,
  coalesce(in_both, 0) AS in_both, coalesce(conflicting, 0) AS conflicting
FROM ranks a JOIN ranks b ON a.r < b.r LEFT JOIN shared s ON s.rank_a = a.r AND s.rank_b = b.r
