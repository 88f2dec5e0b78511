-- The ten best documents by BM25 for the distinct terms of every hundredth document.
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pN\pM]+')) AS term FROM documents
), postings AS (
  SELECT doc_id, term, count(*) AS tf,
         sum(count(*)) OVER (PARTITION BY doc_id) AS length,
         count(*) OVER (PARTITION BY term) AS df
  FROM words GROUP BY doc_id, term
), corpus AS (
  SELECT count(*) AS n, (SELECT count(*) FROM words) / count(*) AS mean_length FROM documents
), scores AS (
  SELECT q.doc_id AS query_id, p.doc_id,
         round(sum(ln(1 + (n - p.df + 0.5) / (p.df + 0.5)) * p.tf * 2.2
                   / (p.tf + 1.2 * (0.25 + 0.75 * p.length / mean_length))), 6) AS score
  FROM postings q JOIN postings p USING (term), corpus
  WHERE q.doc_id % 100 = 0
  GROUP BY q.doc_id, p.doc_id
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores
QUALIFY rank <= 10
