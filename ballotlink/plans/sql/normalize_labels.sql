SELECT row_id, place, office FROM {keyed_profiles}
