WITH linked AS (
  SELECT * FROM profiles JOIN {link_normalized} USING (row_id) WHERE n_persons = 1
), pages AS (
  SELECT nr_cpf_candidato, url, count(*) OVER (PARTITION BY nr_cpf_candidato) AS n_urls
  FROM linked WHERE NOT {is_placeholder: url} GROUP BY nr_cpf_candidato, url
  QUALIFY row_number() OVER (
    PARTITION BY nr_cpf_candidato ORDER BY count(*) DESC, max(row_id) DESC) = 1
), newest AS (
  SELECT nr_cpf_candidato, arg_max(nome_urna, row_id) AS nome_urna,
    arg_max(party_id, row_id) AS party_id, arg_max(ocd_id, row_id) AS ocd_id, count(*) AS n_rows
  FROM linked GROUP BY nr_cpf_candidato
)
SELECT nr_cpf_candidato, url, nome_urna, party_id, ocd_id, n_rows, coalesce(n_urls, 0) AS n_urls,
  coalesce(pages.n_urls, 0) > 1 AS needs_review
FROM newest LEFT JOIN pages USING (nr_cpf_candidato)
