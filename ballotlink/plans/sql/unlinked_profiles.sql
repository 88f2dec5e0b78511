SELECT * FROM {keyed_profiles}
WHERE row_id IN (SELECT row_id FROM {link_normalized} WHERE n_persons = 0)
