SELECT count(*) AS total_rows,
       count(*) FILTER (is_empty) AS empty_rows,
       count(*) FILTER ((maintenance_year BETWEEN 1800 AND 2025) IS NOT TRUE) AS invalid_years
FROM cleaned_cells
WHERE origin = 'register'
