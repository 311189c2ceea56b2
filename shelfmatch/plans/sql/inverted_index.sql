SELECT side, token, id, unit AS unit_weight FROM units
