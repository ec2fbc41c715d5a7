SELECT region, outcome, count(*) AS row_count, sum(population)::BIGINT AS total_population
FROM (SELECT region, population,
             CASE WHEN region IN (SELECT region FROM stored_houses) THEN 'replaced'
                  ELSE 'added' END AS outcome
      FROM decoded_lines
      UNION ALL
      SELECT region, population, 'kept' FROM stored_houses ANTI JOIN decoded_lines USING (region))
GROUP BY region, outcome
