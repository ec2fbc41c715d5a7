SELECT region, count(*) AS row_count, count(DISTINCT locality_name) AS localities,
       avg(maintenance_year) AS avg_year, quantile_disc(maintenance_year, 0.5) AS median_year,
       min(square) AS min_square, max(square) AS max_square, sum(square) AS total_square,
       sum(population)::BIGINT AS total_population
FROM clean_houses
GROUP BY region
