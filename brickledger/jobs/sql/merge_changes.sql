SELECT * EXCLUDE (change_id) FROM merged_houses
