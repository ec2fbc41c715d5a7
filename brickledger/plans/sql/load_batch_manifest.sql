SELECT batch_no, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS payload_bytes
FROM (SELECT *, (row_number() OVER (ORDER BY line_id) - 1) // 10000 + 1 AS batch_no
      FROM export_lines
      WHERE len(string_split(line_text, chr(9))) = 12)
GROUP BY batch_no
