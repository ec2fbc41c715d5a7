SELECT row_number() OVER (
           ORDER BY square DESC, house_id NULLS LAST, region NULLS LAST, locality_name NULLS LAST,
                    address NULLS LAST, maintenance_year NULLS LAST, population NULLS LAST
       )::INT AS place,
       house_id, region, locality_name, address, square, maintenance_year, population
FROM finite_stored_houses
WHERE square > 60
QUALIFY place <= 25
