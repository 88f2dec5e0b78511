WITH template AS (
  SELECT row_id, {profile_columns} FROM profiles
), compared AS (
  SELECT b.table_name, b.column_name, t.column_name AS candidate,
    len(list_intersect(b.keys, t.keys)) AS shared,
    shared / greatest(len(b.keys) + len(t.keys) - shared, 1) AS similarity
  FROM ({value_sets: legacy_profiles} UNION ALL {value_sets: late_profiles}) b,
    {value_sets: template} t
)
SELECT table_name, column_name, if(similarity > 0, candidate, NULL) AS template_column, similarity
FROM compared
QUALIFY row_number() OVER (
  PARTITION BY table_name, column_name ORDER BY similarity DESC, candidate) = 1
