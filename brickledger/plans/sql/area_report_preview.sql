SELECT report, row_number() OVER (PARTITION BY report ORDER BY region NULLS FIRST)::INT AS place,
       region, locality_name, square, maintenance_year
FROM (SELECT 'largest' AS report, * FROM largest_house_per_region
      UNION ALL
      SELECT 'smallest', * FROM smallest_house_per_region)
QUALIFY place <= 20
