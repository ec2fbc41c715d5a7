SELECT row_number() OVER (ORDER BY count(*) DESC, locality_name NULLS LAST)::INT AS place,
       locality_name, count(*) AS row_count
FROM clean_houses
GROUP BY locality_name
QUALIFY place <= 10
