SELECT row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST)::INT AS place,
       region, count(*) AS row_count
FROM clean_houses
GROUP BY region
QUALIFY place <= 10
