SELECT row_number() OVER (ORDER BY large_count DESC, region)::INT AS place, *
FROM (SELECT region, count(*) AS row_count, count(*) FILTER (square > 60) AS large_count,
             sum(square) FILTER (square > 60) AS large_square
      FROM finite_stored_houses
      GROUP BY region)
