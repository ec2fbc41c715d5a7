SELECT region, count(*) AS row_count, count(DISTINCT house_id) AS house_ids,
       sum(square) AS total_square
FROM clean_houses
GROUP BY region
