SELECT * EXCLUDE (gap_days) FROM sessions_by_gap WHERE gap_days = 131
