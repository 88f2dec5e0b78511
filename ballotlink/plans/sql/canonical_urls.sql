WITH cleaned AS (
  SELECT row_id, lower({trimmed: url}) AS value FROM profiles
), links AS (
  SELECT *,
    split_part(value, '#', 1).regexp_replace('^https?://', '').regexp_replace('^(www|m)\.', '')
      AS link
  FROM cleaned
), parts AS (
  SELECT *, rtrim(split_part(link, '?', 1), '/') AS address,
    string_split(regexp_extract(link, '(?s)\?(.*)', 1), '&')
      .list_filter(lambda item: starts_with(item, 'id='))[1] AS id_item
  FROM links
)
SELECT row_id,
  CASE
    WHEN value IS NULL OR value = 'ne' THEN 'placeholder'
    WHEN NOT regexp_matches(address, '[{white_space}]') AND contains(address, '/')
      AND contains(split_part(address, '/', 1), '.') THEN 'page'
    ELSE 'junk'
  END AS kind,
  CASE WHEN kind = 'page' THEN concat_ws('?', address, id_item) END AS page_key
FROM parts
