-- The twenty best documents for every benchmark item, by scoring all of them in whole numbers.
WITH terms AS (
  SELECT doc_id, {search_terms: text} AS term FROM documents
), postings AS (
  SELECT doc_id, term, count(*) AS tf,
         sum(count(*)) OVER (PARTITION BY doc_id) AS length,
         count(*) OVER (PARTITION BY term) AS df
  FROM terms GROUP BY doc_id, term
), corpus AS (
  SELECT count(DISTINCT doc_id) AS n, count(*) AS all_terms FROM terms
), asked AS (
  SELECT item_id, {search_terms: text} AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
  SELECT item_id, doc_id,
         sum(floor(1000 * ln((2 * n + 2) / (2 * df + 1)))::BIGINT
             * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * n // all_terms)))) AS score
  FROM asked JOIN postings USING (term), corpus
  GROUP BY item_id, doc_id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
       doc_id, score::BIGINT AS score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
