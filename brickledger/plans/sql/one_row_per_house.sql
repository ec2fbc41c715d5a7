SELECT *
FROM clean_houses
WHERE house_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY house_id
    ORDER BY list_count([latitude, longitude, maintenance_year, square, population,
                         communal_service_id])
             + list_count([region, locality_name, address, full_address, description]) DESC,
             latitude NULLS LAST, longitude NULLS LAST, maintenance_year NULLS LAST,
             square NULLS LAST, population NULLS LAST, region NULLS LAST, locality_name NULLS LAST,
             address NULLS LAST, full_address NULLS LAST, communal_service_id NULLS LAST,
             description NULLS LAST
) = 1
