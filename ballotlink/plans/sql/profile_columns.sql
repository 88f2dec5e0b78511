{backlog_columns}, district_name, party
