WITH sides AS (
    SELECT house_id, count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows
    FROM (SELECT house_id, true AS is_old FROM finite_stored_houses
          UNION ALL
          SELECT house_id, false FROM clean_houses WHERE house_id IS NOT NULL)
    GROUP BY house_id
), one_sided AS (
    (SELECT * FROM finite_stored_houses EXCEPT SELECT * FROM clean_houses)
    UNION ALL
    (SELECT * FROM clean_houses EXCEPT SELECT * FROM finite_stored_houses)
), differences AS (
    SELECT house_id, string_agg(column_name, ',' ORDER BY position) AS names
    FROM (SELECT house_id, position, column_name FROM house_values
          GROUP BY ALL HAVING count(DISTINCT held) > 1)
    GROUP BY house_id
), judged AS (
    SELECT *, CASE WHEN old_rows = 0 THEN 'added'
                   WHEN new_rows = 0 THEN 'removed'
                   WHEN house_id IN (SELECT house_id FROM one_sided) THEN 'changed'
                   ELSE 'unchanged' END AS status
    FROM sides
)
SELECT judged.*, CASE WHEN status = 'changed' THEN coalesce(names, '') END AS changed_columns
FROM judged LEFT JOIN differences USING (house_id)
