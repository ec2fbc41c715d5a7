SELECT * FROM stored_and_resent_copies WHERE table_rows <> source_rows
