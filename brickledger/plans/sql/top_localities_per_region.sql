SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, locality_name NULLS LAST)::INT
           AS place,
       locality_name, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share
FROM clean_houses
GROUP BY region, locality_name
QUALIFY place <= 10
