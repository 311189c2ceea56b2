SELECT side, id, token, weight FROM weights
