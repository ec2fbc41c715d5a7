SELECT region, house_id, count(*) AS copies, min(position) AS first_position
FROM (SELECT *, row_number() OVER (ORDER BY region NULLS FIRST, house_id NULLS FIRST) AS position
      FROM clean_houses)
GROUP BY region, house_id
