-- The pairs that the classifier scores.
SELECT p.row_id AS profile_row_id, r.row_id AS registry_row_id
FROM {keyed_profiles} p JOIN {keyed_registry} r ON figure_id = nr_candidato AND p.place = r.place
WHERE snapshot_label = '1309'
UNION
SELECT profile_row_id, registry_row_id FROM match_labels
WHERE profile_row_id IN (SELECT row_id FROM profiles)
  AND registry_row_id IN (SELECT row_id FROM registry)
