SELECT house_id, maintenance_year, told_year,
       CASE WHEN maintenance_year BETWEEN 1800 AND 2025 THEN 'conflicts' ELSE 'fills' END AS verdict
FROM (SELECT *, try_cast(regexp_extract(description, '(?:^|[^0-9])([0-9]{4}) год', 1) AS INT)
                    AS told_year
      FROM clean_houses)
WHERE told_year BETWEEN 1800 AND 2025 AND told_year IS DISTINCT FROM maintenance_year
