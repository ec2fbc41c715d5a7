-- The median here is exact. The query's is too, up to some tens of thousands of years.
SELECT (sign(sum(maintenance_year))
        * ((200 * abs(sum(maintenance_year)) + count(maintenance_year))
           // nullif(2 * count(maintenance_year), 0))) / 100 AS avg_year,
       quantile_disc(maintenance_year, 0.5) AS median_year
FROM clean_houses
