WITH faults AS (SELECT count(*) AS lines FROM decoded_lines WHERE faulty)
SELECT region, count(*) AS row_count, sum(population)::BIGINT AS total_population, outcome,
       (SELECT lines FROM faults) AS faulty_lines
FROM (SELECT region, population, 'kept' AS outcome FROM stored_houses
      WHERE (SELECT lines FROM faults) > 0
      UNION ALL
      SELECT region, population, 'replaced' FROM decoded_lines
      WHERE (SELECT lines FROM faults) = 0)
GROUP BY region, outcome
