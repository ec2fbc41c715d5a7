WITH dated AS (
    SELECT * FROM clean_houses WHERE maintenance_year BETWEEN 1800 AND 2025
), localities AS (
    SELECT region, locality_name, quantile_disc(maintenance_year, 0.5) AS of_locality
    FROM dated GROUP BY ALL
), regions AS (
    SELECT region, quantile_disc(maintenance_year, 0.5) AS of_region FROM dated GROUP BY ALL
), undated AS (
    SELECT *, (SELECT quantile_disc(maintenance_year, 0.5) FROM dated) AS of_all
    FROM clean_houses
    WHERE (maintenance_year BETWEEN 1800 AND 2025) IS NOT TRUE
)
SELECT house_id, region, locality_name, coalesce(of_locality, of_region, of_all) AS filled_year,
       CASE WHEN of_locality IS NOT NULL THEN 'locality'
            WHEN of_region IS NOT NULL THEN 'region'
            WHEN of_all IS NOT NULL THEN 'all' END AS basis
FROM undated
LEFT JOIN localities USING (region, locality_name)
LEFT JOIN regions USING (region)
