SELECT row_id, {folded: figure_name} AS name_folded, name_key, state_key FROM {keyed_profiles}
