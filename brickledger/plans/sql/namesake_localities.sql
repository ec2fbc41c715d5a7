SELECT locality_name, region, count(*) AS row_count,
       count(*) OVER (PARTITION BY locality_name) AS name_regions,
       (sum(count(*)) OVER (PARTITION BY locality_name))::BIGINT AS name_rows
FROM clean_houses
WHERE region IS NOT NULL AND locality_name IS NOT NULL
GROUP BY locality_name, region
QUALIFY name_regions > 1
