-- Each distinct row, and how often the stored table and the resent rows hold it.
SELECT * EXCLUDE (in_table),
       count(*) FILTER (in_table) AS table_rows, count(*) FILTER (NOT in_table) AS source_rows
FROM (
    SELECT *, true AS in_table FROM finite_stored_houses
    UNION ALL
    SELECT house_id, latitude, longitude, maintenance_year, square, population, region,
           locality_name, address, full_address, communal_service_id, description, false
    FROM cleaned_cells
    WHERE origin = 'resent'
)
GROUP BY ALL
