WITH points AS (
    SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AS in_range
    FROM clean_houses
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), distances AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(latitude - centre_lat) / 2), 2)
               + cos(radians(latitude)) * cos(radians(centre_lat))
                 * pow(sin(radians(longitude - centre_lon) / 2), 2)))) AS distance_km
    FROM points JOIN locality_centres USING (region, locality_name)
    WHERE in_range
)
SELECT house_id, region, locality_name, latitude, longitude, 'far' AS reason, distance_km
FROM distances WHERE distance_km > 100
UNION ALL
SELECT house_id, region, locality_name, latitude, longitude, 'out_of_range', NULL
FROM points WHERE NOT in_range
