district_id NULLS FIRST, ocd_id NULLS FIRST, district_type NULLS FIRST, office_title NULLS FIRST,
figure_name NULLS FIRST, nome_urna NULLS FIRST, figure_id NULLS FIRST, party_id NULLS FIRST,
url NULLS FIRST
