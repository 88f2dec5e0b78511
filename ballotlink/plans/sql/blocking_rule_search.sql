WITH ours AS (
  SELECT row_id AS profile_row_id, [name_key, ballot_key, figure_id, place, office] AS fields
  FROM {keyed_profiles}
), theirs AS (
  SELECT row_id AS registry_row_id,
    [name_key, {match_key: nm_urna_candidato}, nr_candidato, place, office] AS fields
  FROM {keyed_registry} WHERE snapshot_label = '1309'
), rules AS (
  SELECT [field FOR field IN range(1, 6) IF (bits >> (field - 1)) & 1 = 1] AS chosen
  FROM range(1, 32) AS sets(bits)
), known AS (
  SELECT profile_row_id, registry_row_id
  FROM match_labels JOIN ours USING (profile_row_id) JOIN theirs USING (registry_row_id)
  GROUP BY ALL HAVING bool_and(is_match)
), our_blocks AS (
  SELECT profile_row_id, chosen, list_select(fields, chosen) AS block FROM ours, rules
  WHERE list_count(block) = len(chosen)
), their_blocks AS (
  SELECT registry_row_id, chosen, list_select(fields, chosen) AS block FROM theirs, rules
), costs AS (
  SELECT chosen, sum(m * n) AS n_pairs, max(m * n) AS largest_block
  FROM (SELECT chosen, block, count(*) AS m FROM our_blocks GROUP BY ALL)
  JOIN (SELECT chosen, block, count(*) AS n FROM their_blocks GROUP BY ALL) USING (chosen, block)
  GROUP BY chosen
), kept AS (
  SELECT chosen, count(*) AS found FROM known JOIN our_blocks USING (profile_row_id)
  JOIN their_blocks USING (registry_row_id, chosen, block) GROUP BY chosen
), report AS (
  SELECT list_select(['name', 'ballot_name', 'number', 'place', 'office'], chosen)
      .array_to_string('+') AS rule,
    coalesce(n_pairs, 0)::BIGINT AS n_pairs, coalesce(largest_block, 0) AS largest_block,
    coalesce(found, 0) AS found
  FROM rules LEFT JOIN costs USING (chosen) LEFT JOIN kept USING (chosen)
)
SELECT *, found / nullif((SELECT count(*) FROM known), 0) AS pair_recall,
  NOT EXISTS (
    SELECT 1 FROM report other WHERE other.n_pairs <= own.n_pairs AND other.found >= own.found
      AND (other.n_pairs < own.n_pairs OR other.found > own.found)) AS efficient
FROM report own
