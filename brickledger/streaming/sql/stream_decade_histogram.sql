SELECT try_cast(floor(maintenance_year / 10) * 10 AS INT) AS decade,
       count(*) FILTER (weight = 1) AS row_count, sum(weight)::BIGINT AS net_change
FROM (SELECT maintenance_year, 1 AS weight FROM merged_houses
      UNION ALL
      SELECT maintenance_year, -1 FROM stored_houses)
GROUP BY ALL
HAVING row_count > 0
