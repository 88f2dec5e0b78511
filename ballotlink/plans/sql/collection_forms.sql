-- The rows of collection_sheets without their sheet.
WITH held AS (
  SELECT nr_cpf_candidato, count({page_key: url}) AS pages FROM {recovery_delivery} GROUP BY 1
)
SELECT nr_cpf_candidato,
  CASE
    WHEN pages = 0 THEN 'no_page'
    WHEN nr_cpf_candidato IN (SELECT nr_cpf_candidato FROM {backlog_link} WHERE outcome = 'review')
      THEN 'in_review'
    ELSE 'not_found'
  END AS reason,
  '2026' AS ano_eleicao, place AS nome_ue, nr_candidato,
  (SELECT min(party_id) FROM parties WHERE party = nm_partido) AS sg_partido,
  nm_partido, ds_cargo, nm_candidato, nm_urna_candidato, NULL::VARCHAR AS url1
FROM {latest_persons} LEFT JOIN held USING (nr_cpf_candidato)
WHERE coalesce(pages, 0) = 0
