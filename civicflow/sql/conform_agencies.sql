SELECT id, name, type, state, total_shootings FROM agencies
