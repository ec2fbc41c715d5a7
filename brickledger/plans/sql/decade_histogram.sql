SELECT row_number() OVER (ORDER BY decade NULLS FIRST)::INT AS place, decade, count(*) AS row_count
FROM (SELECT try_cast(floor(maintenance_year / 10) * 10 AS INT) AS decade FROM clean_houses)
GROUP BY decade
