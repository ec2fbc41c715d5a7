SELECT region, locality_name, square, maintenance_year
FROM clean_houses
WHERE square IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region
    ORDER BY square DESC, house_id NULLS LAST, locality_name NULLS LAST, maintenance_year NULLS LAST
) = 1
