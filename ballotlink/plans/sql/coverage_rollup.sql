WITH flagged AS (
  SELECT place, office, nm_partido, {is_delivered: p.nr_cpf_candidato} AS is_covered,
    EXISTS (
      SELECT 1 FROM delivered d
      WHERE d.nr_cpf_candidato = p.nr_cpf_candidato AND NOT {is_placeholder: url}
    ) AS has_page
  FROM {latest_persons} p
), levels (level, place, office, nm_partido, is_covered, has_page) AS (
  SELECT 'place_office', place, office, NULL, is_covered, has_page FROM flagged
  UNION ALL SELECT 'place', place, NULL, NULL, is_covered, has_page FROM flagged
  UNION ALL SELECT 'office', NULL, office, NULL, is_covered, has_page FROM flagged
  UNION ALL SELECT 'party', NULL, NULL, nm_partido, is_covered, has_page FROM flagged
  UNION ALL SELECT 'total', NULL, NULL, NULL, is_covered, has_page FROM flagged
)
SELECT level, place, office, nm_partido, count(*) AS persons,
  count(*) FILTER (is_covered) AS covered, count(*) FILTER (has_page) AS with_page,
  count(*) FILTER (has_page) / count(*) AS page_share
FROM levels GROUP BY level, place, office, nm_partido
