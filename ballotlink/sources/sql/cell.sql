nullif(nullif(cells[list_position(names, '$1')], ''), 'NA') AS $1
