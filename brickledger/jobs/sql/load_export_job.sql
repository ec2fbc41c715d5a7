SELECT * EXCLUDE (line_id, faulty) FROM decoded_lines
