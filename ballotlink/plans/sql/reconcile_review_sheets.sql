WITH sheets AS (
  SELECT sheet, nr_cpf_candidato, url, [{candidacy_columns}] AS cells
  FROM (SELECT 'sent' AS sheet, * FROM {incremental_worklist}
        UNION ALL BY NAME SELECT * FROM reviews WHERE sheet IN ('1209', '1309'))
  WHERE nr_cpf_candidato IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sheet, nr_cpf_candidato, url ORDER BY row_id) = 1
), lines AS (
  SELECT nr_cpf_candidato, url,
    any_value(cells) FILTER (sheet = 'sent') AS sent,
    any_value(cells) FILTER (sheet = '1209') AS ours,
    any_value(cells) FILTER (sheet = '1309') AS theirs
  FROM sheets GROUP BY ALL
), compared AS (
  SELECT *, {line_change: ours} AS change_1209, {line_change: theirs} AS change_1309,
    {changed_cells: ours} AS our_cells, {changed_cells: theirs} AS their_cells
  FROM lines
), judged AS (
  SELECT *,
    CASE
      WHEN 'deleted' IN (change_1209, change_1309)
        THEN if(ours IS NULL AND theirs IS NULL, 'dropped', 'conflict')
      WHEN len([n FOR n IN our_cells
                IF list_contains(their_cells, n) AND ours[n] IS DISTINCT FROM theirs[n]]) > 0
        THEN 'conflict'
      ELSE 'merged'
    END AS outcome,
    [CASE WHEN list_contains(our_cells, n) THEN ours[n]
          WHEN list_contains(their_cells, n) THEN theirs[n] ELSE sent[n] END
     FOR n IN range(1, 9)] AS result
  FROM compared
)
SELECT nr_cpf_candidato, url, change_1209, change_1309, outcome,
  cells[1] AS district_id, cells[2] AS ocd_id, cells[3] AS district_type, cells[4] AS office_title,
  cells[5] AS figure_name, cells[6] AS nome_urna, cells[7] AS figure_id, cells[8] AS party_id
FROM (SELECT *, if(outcome = 'merged', result, NULL) AS cells FROM judged)
