WITH entries AS (
  SELECT k.*, candidate_key, person_id, {is_latest_person: k.nr_cpf_candidato} AS is_person
  FROM {keyed_registry} k JOIN {registry_candidate_index} USING (row_id)
  WHERE snapshot_label = '1309' AND row_id IN (SELECT row_id FROM {eligible_rows})
), hits AS (
  SELECT *, count(*) OVER (PARTITION BY row_id) AS n_candidates
  FROM (
    SELECT DISTINCT candidate_key, p.row_id
    FROM entries e JOIN {keyed_profiles} p USING (name_key, aliased_state_key)
    WHERE nr_candidato = figure_id AND '' NOT IN (name_key, figure_id, aliased_state_key)
  ) JOIN {canonical_urls} USING (row_id) JOIN {link_allow_deny} USING (row_id)
), judged AS (
  SELECT candidate_key, person_id, count(row_id) AS n_rows, count(DISTINCT page_key) AS n_pages,
    CASE
      WHEN n_rows = 0 THEN 'not_found'
      WHEN bool_or(outcome = 'denied') THEN 'denied'
      WHEN n_pages = 0 THEN 'no_page'
      WHEN n_pages > 1 OR max(n_candidates) > 1 THEN 'review'
      ELSE 'released'
    END AS verdict,
    if(verdict = 'released', min(row_id) FILTER (page_key IS NOT NULL), NULL) AS profile_row_id
  FROM (SELECT candidate_key, person_id FROM entries
        GROUP BY ALL HAVING count(*) FILTER (is_person) = 0)
    LEFT JOIN hits USING (candidate_key)
  GROUP BY candidate_key, person_id
)
SELECT candidate_key, person_id, verdict AS outcome, n_rows, n_pages, profile_row_id, url
FROM judged LEFT JOIN profiles ON row_id = profile_row_id
