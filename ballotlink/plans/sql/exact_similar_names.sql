-- Every pair that the approximate search for similar names may return.
WITH p AS (
  SELECT row_id, place, {trigrams: name_key} AS grams FROM {unlinked_profiles}
), r AS (
  SELECT nr_cpf_candidato, place, {trigrams: name_key} AS grams FROM {latest_persons}
)
SELECT row_id, nr_cpf_candidato, count(*) / (a.size + b.size - count(*)) AS similarity
FROM (SELECT row_id, place, len(grams) AS size, unnest(grams) AS gram FROM p) a
JOIN (SELECT nr_cpf_candidato, place, len(grams) AS size, unnest(grams) AS gram FROM r) b
  USING (place, gram)
GROUP BY row_id, nr_cpf_candidato, a.size, b.size HAVING similarity >= 0.7
