SELECT CASE grouping(region, locality_name) WHEN 0 THEN 'locality' WHEN 1 THEN 'region'
            ELSE 'total' END AS grain,
       region, locality_name, count(*) AS row_count, count(*) FILTER (square > 60) AS large_count,
       sum(square) AS total_square, sum(population)::BIGINT AS total_population
FROM clean_houses
GROUP BY ROLLUP (region, locality_name)
