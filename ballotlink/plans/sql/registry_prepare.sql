SELECT * EXCLUDE (row_id), {place: nm_ue} AS place, {office: ds_cargo} AS office
FROM {eligible_rows}
WHERE nr_cpf_candidato IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY snapshot_label, nr_cpf_candidato) = 1
