SELECT communal_service_id, count(*) AS row_count, count(DISTINCT region) AS regions,
       first(region ORDER BY rows_there DESC, region) FILTER (region IS NOT NULL) AS main_region,
       sum(square) AS total_square, sum(population)::BIGINT AS total_population,
       avg(maintenance_year) FILTER (maintenance_year BETWEEN 1800 AND 2025) AS avg_year
FROM (SELECT *, count(*) OVER (PARTITION BY communal_service_id, region) AS rows_there
      FROM clean_houses
      WHERE communal_service_id IS NOT NULL)
GROUP BY communal_service_id
