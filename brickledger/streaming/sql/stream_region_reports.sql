SELECT region, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, region NULLS LAST)::INT AS place,
       avg(maintenance_year) AS avg_year,
       max(square) AS max_square, min(house_id) FILTER (square = most) AS largest_house_id,
       min(square) AS min_square, min(house_id) FILTER (square = fewest) AS smallest_house_id
FROM (SELECT *, max(square) OVER (PARTITION BY region) AS most,
             min(square) OVER (PARTITION BY region) AS fewest
      FROM clean_houses)
GROUP BY region
