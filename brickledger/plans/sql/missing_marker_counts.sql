SELECT column_name,
       CASE WHEN cell IS NULL THEN '(null)' WHEN cell = '' THEN '(empty)' ELSE cell END AS marker,
       count(*) AS cell_count
FROM register_cells
WHERE is_missing
GROUP BY ALL
