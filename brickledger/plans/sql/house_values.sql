-- For each id and side, the sorted set of values that each other column holds, null included.
SELECT house_id, side, position, column_name, list(DISTINCT value ORDER BY value) AS held
FROM (
    SELECT house_id, side, unnest(range(11)) AS position,
           unnest(['latitude', 'longitude', 'maintenance_year', 'square', 'population', 'region',
                   'locality_name', 'address', 'full_address', 'communal_service_id',
                   'description']) AS column_name,
           unnest([(latitude + 0.0)::TEXT, (longitude + 0.0)::TEXT, maintenance_year::TEXT,
                   (square + 0.0)::TEXT, population::TEXT, region, locality_name, address,
                   full_address, (communal_service_id + 0.0)::TEXT, description]) AS value
    FROM (SELECT 'new' AS side, * FROM clean_houses
          UNION ALL
          SELECT 'old', * FROM finite_stored_houses)
)
GROUP BY ALL
