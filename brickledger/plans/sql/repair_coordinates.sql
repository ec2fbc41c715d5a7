SELECT house_id, region, locality_name, chosen.lat AS latitude, chosen.lon AS longitude,
       chosen.repair AS repair
FROM point_readings
WHERE chosen.repair IS NOT NULL
