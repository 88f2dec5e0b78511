SELECT unnest([',', ';']) AS separator, row_id,
  nullif(nullif(COLUMNS(* EXCLUDE (row_id)), ''), 'NA')
FROM delivered
