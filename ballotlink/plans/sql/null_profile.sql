SELECT {missing_values_in: figure_name} FROM delivered
UNION ALL SELECT {missing_values_in: nome_urna} FROM delivered
UNION ALL SELECT {missing_values_in: figure_id} FROM delivered
UNION ALL SELECT {missing_values_in: district_id} FROM delivered
UNION ALL SELECT {missing_values_in: district_name} FROM delivered
UNION ALL SELECT {missing_values_in: office_title} FROM delivered
UNION ALL SELECT {missing_values_in: party_id} FROM delivered
UNION ALL SELECT {missing_values_in: party} FROM delivered
UNION ALL SELECT {missing_values_in: ocd_id} FROM delivered
UNION ALL SELECT {missing_values_in: url} FROM delivered
