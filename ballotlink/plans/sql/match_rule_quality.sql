WITH fired AS (
  SELECT is_match, unnest(['slot', 'exact_names', 'tolerant', 'tolerant_alias']) AS rule,
    coalesce(figure_id = nr_candidato AND unnest([
      p.place = r.place AND p.office = r.office,
      figure_name = nm_candidato AND nome_urna = nm_urna_candidato,
      p.name_key = r.name_key AND p.state_key = r.state_key,
      p.name_key = r.name_key AND p.aliased_state_key = r.aliased_state_key
    ]), false) AS fires
  FROM match_labels
  JOIN {keyed_profiles} p ON p.row_id = profile_row_id
  JOIN {keyed_registry} r ON r.row_id = registry_row_id
)
SELECT rule,
  count(*) FILTER (fires AND is_match) AS tp,
  count(*) FILTER (fires AND NOT is_match) AS fp,
  count(*) FILTER (NOT fires AND is_match) AS fn,
  count(*) FILTER (NOT fires AND NOT is_match) AS tn,
  tp / nullif(tp + fp, 0) AS match_precision,
  tp / nullif(tp + fn, 0) AS match_recall
FROM unnest(['slot', 'exact_names', 'tolerant', 'tolerant_alias']) rules(rule)
LEFT JOIN fired USING (rule) GROUP BY rule
