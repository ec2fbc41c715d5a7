SELECT floor(latitude * 100)::INT AS lat_cell, floor(longitude * 100)::INT AS lon_cell,
       count(*) AS row_count, count(DISTINCT (latitude, longitude)) AS distinct_points,
       sum(square) AS total_square,
       avg(maintenance_year) FILTER (maintenance_year BETWEEN 1800 AND 2025) AS avg_year
FROM clean_houses
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY ALL
