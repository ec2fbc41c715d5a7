SELECT cell AS raw_square, count(*) AS row_count, number AS square,
       CASE WHEN is_missing THEN 'missing' WHEN number IS NULL THEN 'unreadable' ELSE 'parsed' END
           AS status
FROM register_cells
WHERE column_name = 'square' AND cell IS NOT NULL
GROUP BY ALL
