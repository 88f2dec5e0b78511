district_id, ocd_id, district_type, office_title, figure_name, nome_urna, figure_id, party_id
