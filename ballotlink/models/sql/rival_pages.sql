-- The pages among which a choice is proposed, and the page that reviews kept, if they agree.
WITH options AS (
  SELECT figure_name, figure_id, url FROM profiles
  WHERE figure_name IS NOT NULL AND figure_id IS NOT NULL AND NOT {is_placeholder: url}
  GROUP BY figure_name, figure_id, url
  QUALIFY count(*) OVER (PARTITION BY figure_name, figure_id) > 1
), agreed AS (
  SELECT figure_name, figure_id, min(url) AS url FROM reviews WHERE dup = 1
  GROUP BY figure_name, figure_id HAVING count(DISTINCT [url]) = 1
)
SELECT options.*, kept.url AS kept_url
FROM options LEFT JOIN (FROM agreed INTERSECT FROM options) kept USING (figure_name, figure_id)
