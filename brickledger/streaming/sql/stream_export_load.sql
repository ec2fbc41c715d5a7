SELECT line_id, 'loaded' AS outcome, 12 AS field_count, house_id, region, square, description
FROM decoded_lines
UNION ALL BY NAME
SELECT line_id, 'rejected' AS outcome, field_count FROM export_line_rejects
