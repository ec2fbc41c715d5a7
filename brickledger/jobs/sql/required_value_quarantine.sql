SELECT house_id, latitude, longitude, region, full_address,
       concat_ws(',', CASE WHEN house_id IS NULL THEN 'house_id' END,
                 CASE WHEN latitude IS NULL THEN 'latitude' END,
                 CASE WHEN longitude IS NULL THEN 'longitude' END,
                 CASE WHEN region IS NULL THEN 'region' END) AS lacking
FROM clean_houses
WHERE lacking <> ''
