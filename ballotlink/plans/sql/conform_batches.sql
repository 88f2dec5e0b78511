WITH late AS (
  SELECT l.*, d.ocd_id, d.district_type
  FROM late_profiles l
  LEFT JOIN districts d
    ON {place: l.nome_ue} = {place: d.state} AND {office: l.ds_cargo} = {office: d.title}
  WHERE ano_eleicao IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY d.ocd_id, d.district_type) = 1
), stacked AS (
  SELECT 3 AS source_rank, row_id AS source_id, 0 AS record_no, {profile_columns}
  FROM profiles WHERE office_title IN ('Senador', 'PRESIDENTE', 'Governador do estado')
  UNION ALL
  SELECT 1, row_id, 0, state, ocd_id, district_type, title, nome_completo, nome_urna, numero,
    sigla_partido, url, state, nome_partido
  FROM legacy_profiles
  UNION ALL
  SELECT 2, file_id, record_no, {profile_columns} FROM {batch_file_ingest} WHERE separator = ','
  UNION ALL
  SELECT 4, row_id, 0, nome_ue, ocd_id, district_type, ds_cargo, nm_candidato, nm_urna_candidato,
    nr_candidato, sg_partido, url1, nome_ue, nm_partido
  FROM late
  UNION ALL
  SELECT 5, file_id, record_no, {backlog_columns}, district_id, party
  FROM {batch_file_ingest} WHERE separator = ';'
)
SELECT * REPLACE ({place: district_id} AS district_id, {office: office_title} AS office_title)
FROM stacked
