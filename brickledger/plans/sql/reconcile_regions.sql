WITH both_sides AS (
    SELECT *, true AS in_table FROM finite_stored_houses
    UNION ALL
    SELECT *, false FROM clean_houses
), copies AS (
    SELECT * EXCLUDE (in_table),
           count(*) FILTER (in_table) AS of_table, count(*) FILTER (NOT in_table) AS of_source
    FROM both_sides
    GROUP BY ALL
)
SELECT region, sum(of_table)::BIGINT AS table_rows, sum(of_source)::BIGINT AS source_rows,
       bool_and(of_table = of_source) AS in_sync
FROM copies
GROUP BY region
