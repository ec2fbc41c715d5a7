WITH quartiles AS (
    SELECT region, areas[ceil(len(areas) / 4)::INT] AS q1, areas[ceil(3 * len(areas) / 4)::INT] AS q3
    FROM (SELECT region, list(square ORDER BY square) AS areas
          FROM clean_houses WHERE square > 0 GROUP BY region)
)
SELECT house_id, house.region, square, q3 + 3 * (q3 - q1) AS upper_limit,
       CASE WHEN square <= 0 THEN 'not_positive' ELSE 'too_large' END AS reason
FROM clean_houses AS house
LEFT JOIN quartiles ON house.region IS NOT DISTINCT FROM quartiles.region
WHERE square <= 0 OR square > q3 + 3 * (q3 - q1)
