-- Each language's 2000 most cohesive phrases of two or three words, from the counts of all phrases.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         regexp_extract_all(unnest(regexp_split_to_array({ascii_lower: text}, '[.,;:!?\x0A-\x0D]')),
                            '[^\x20\x09]+') AS words
  FROM documents
), counts AS (
  SELECT lang, words[first:first + size - 1] AS words, count(*)::HUGEINT AS f
  FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first
        FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces))
  GROUP BY ALL
), candidates AS (
  SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
), scored AS (
  SELECT c.lang, c.words, c.f AS a, head.f AS l, tail.f AS r, 1000000 * a * a // (l * r) AS score
  FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM candidates) c
  JOIN counts head ON head.lang = c.lang AND head.words = c.words[:cut]
  JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
), holders AS (
  SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM candidates WHERE len(words) = 3
), totals AS (
  SELECT lang, sum(f) AS n FROM counts WHERE len(words) = 1 GROUP BY lang
)
SELECT lang,
       row_number() OVER (
         PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
       array_to_string(words, ' ') AS phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r,
       n::BIGINT AS n, score::BIGINT AS score
FROM scored s JOIN totals USING (lang)
WHERE NOT EXISTS (
  SELECT 1 FROM holders h WHERE h.lang = s.lang AND h.words = s.words AND 100 * h.f >= 50 * s.a)
QUALIFY rank <= 2000
