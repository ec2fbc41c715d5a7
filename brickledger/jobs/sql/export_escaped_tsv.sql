SELECT texts[1] AS house_id, latitude, longitude, texts[2] AS maintenance_year, square,
       texts[3] AS population, texts[4] AS region, texts[5] AS locality_name, texts[6] AS address,
       texts[7] AS full_address, communal_service_id, texts[8] AS description, 12 AS field_count
FROM (SELECT *, [coalesce(replace(replace(replace(replace(
                     cell, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')
                 FOR cell IN [house_id, maintenance_year::TEXT, population::TEXT, region,
                              locality_name, address, full_address, description]] AS texts
      FROM clean_houses)
