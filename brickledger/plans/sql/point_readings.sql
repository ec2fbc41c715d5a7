-- Each row that has a centre, with its leniently read point and the first reading near that centre.
WITH reread AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                 THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [translate(raw.latitude, ', °', '.'), translate(raw.longitude, ', °', '.')]
           ] AS point
    FROM cleaned_cells JOIN locality_centres USING (region, locality_name)
    WHERE origin = 'register'
), tried AS (
    SELECT *, [reading FOR reading IN [
                   {lat: latitude, lon: longitude, repair: NULL},
                   {lat: point[1], lon: point[2], repair: 'notation'},
                   {lat: point[2], lon: point[1], repair: 'swapped'},
                   {lat: point[1], lon: -point[2], repair: 'longitude_sign'}]
               IF CASE WHEN abs(reading.lat) <= 90 AND abs(reading.lon) <= 180 THEN
                   2 * 6371 * asin(least(1, sqrt(
                       pow(sin(radians(reading.lat - centre_lat) / 2), 2)
                       + cos(radians(reading.lat)) * cos(radians(centre_lat))
                         * pow(sin(radians(reading.lon - centre_lon) / 2), 2)))) <= 100 END
              ][1] AS chosen
    FROM reread
)
SELECT * FROM tried
