SELECT house_id, region, raw.maintenance_year AS raw_year, maintenance_year,
       CASE WHEN coalesce(raw.maintenance_year, '') IN markers THEN 'missing'
            WHEN maintenance_year IS NULL THEN 'unreadable'
            WHEN maintenance_year < 1800 THEN 'too_early'
            ELSE 'too_late' END AS reason
FROM cleaned_cells
WHERE origin = 'register' AND (maintenance_year BETWEEN 1800 AND 2025) IS NOT TRUE
