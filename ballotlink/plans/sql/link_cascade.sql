WITH p AS (
  SELECT *, figure_name AS name, figure_id AS number FROM {keyed_profiles}
), r AS (
  SELECT *, nm_candidato AS name, nr_candidato AS number, nr_cpf_candidato AS id
  FROM {latest_persons}
), candidates AS (
  SELECT row_id, id, 1 AS pass FROM p JOIN r USING (name, number, place)
  UNION ALL SELECT row_id, id, 2 FROM p JOIN r USING (name_key, number, place)
  UNION ALL SELECT row_id, id, 3 FROM p JOIN r USING (ballot_key, number, place)
  UNION ALL SELECT row_id, id, 4 FROM p JOIN r USING (name_key, place, office)
  UNION ALL SELECT row_id, id, 5 FROM p JOIN r USING (name_key, number)
),
pass_0 AS (SELECT * FROM candidates WHERE false),
pass_1 AS {links_after: pass_0},
pass_2 AS {links_after: pass_1},
pass_3 AS {links_after: pass_2},
pass_4 AS {links_after: pass_3},
pass_5 AS {links_after: pass_4}
SELECT row_id, id AS nr_cpf_candidato, pass AS match_pass
FROM profiles LEFT JOIN pass_5 USING (row_id)
