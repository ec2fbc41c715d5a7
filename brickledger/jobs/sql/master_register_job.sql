WITH totals AS (
    SELECT group_id, count(*) AS source_rows
    FROM clean_houses JOIN same_building_groups USING (house_id)
    GROUP BY group_id
), survivors AS (
    SELECT *
    FROM one_row_per_house JOIN same_building_groups USING (house_id)
    QUALIFY row_number() OVER (
        PARTITION BY group_id
        ORDER BY list_count([latitude, longitude, maintenance_year, square, population,
                             communal_service_id])
                 + list_count([region, locality_name, address, full_address, description]) DESC,
                 house_id
    ) = 1
), proposed AS (
    SELECT s.*, source_rows, usual_region AS new_region,
           if(chosen.repair IS NULL, s.latitude, chosen.lat) AS new_latitude,
           if(chosen.repair IS NULL, s.longitude, chosen.lon) AS new_longitude,
           [year FOR year IN [
                s.maintenance_year,
                try_cast(regexp_extract(s.description, '(?:^|[^0-9])([0-9]{4}) год', 1) AS INT)]
            IF year BETWEEN 1800 AND 2025][1] AS new_year
    FROM survivors s
    JOIN totals USING (group_id)
    LEFT JOIN unify_region_spellings u ON u.region = s.region
    LEFT JOIN point_readings p
        ON p.house_id = s.house_id
        AND (p.latitude, p.longitude, p.maintenance_year, p.square, p.population, p.region,
             p.locality_name, p.address, p.full_address, p.communal_service_id, p.description)
            IS NOT DISTINCT FROM
            (s.latitude, s.longitude, s.maintenance_year, s.square, s.population, s.region,
             s.locality_name, s.address, s.full_address, s.communal_service_id, s.description)
    QUALIFY row_number() OVER (
        PARTITION BY group_id ORDER BY point[1] NULLS LAST, point[2] NULLS LAST
    ) = 1
)
SELECT group_id AS building_id, source_rows, house_id, new_latitude AS latitude,
       new_longitude AS longitude, new_year AS maintenance_year, square, population,
       new_region AS region, locality_name, address, full_address, communal_service_id, description,
       concat_ws(',',
           if(proposed.latitude IS DISTINCT FROM new_latitude, 'latitude', NULL),
           if(proposed.longitude IS DISTINCT FROM new_longitude, 'longitude', NULL),
           if(proposed.maintenance_year IS DISTINCT FROM new_year, 'maintenance_year', NULL),
           if(proposed.region IS DISTINCT FROM new_region, 'region', NULL)) AS mended
FROM proposed
