WITH counts AS (
    SELECT house_id, count(*) AS row_count, count(DISTINCT house) AS versions
    FROM clean_houses AS house
    GROUP BY house_id
    HAVING count(*) > 1
)
SELECT house_id, row_count, versions,
       coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (len(held) > 1), '')
           AS differing_columns
FROM counts
JOIN house_values USING (house_id)
WHERE side = 'new'
GROUP BY house_id, row_count, versions
