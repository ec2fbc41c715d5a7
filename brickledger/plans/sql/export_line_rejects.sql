SELECT line_id, len(string_split(line_text, chr(9)))::INT AS field_count,
       substring(line_text, 1, 200) AS excerpt
FROM export_lines
WHERE field_count <> 12
