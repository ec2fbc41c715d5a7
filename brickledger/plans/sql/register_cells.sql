-- One row per cell of the register: its column, its raw text, and its cleaned text or number.
SELECT *, coalesce(cell, '') IN markers AS is_missing
FROM (
    SELECT markers,
           unnest(['house_id', 'region', 'locality_name', 'address', 'full_address', 'description',
                   'latitude', 'longitude', 'maintenance_year', 'square', 'population',
                   'communal_service_id']) AS column_name,
           unnest([raw.house_id, raw.region, raw.locality_name, raw.address, raw.full_address,
                   raw.description, raw.latitude, raw.longitude, raw.maintenance_year, raw.square,
                   raw.population, raw.communal_service_id]) AS cell,
           unnest([house_id, region, locality_name, address, full_address, description]) AS text,
           unnest([NULL, NULL, NULL, NULL, NULL, NULL, latitude, longitude, maintenance_year,
                   square, population, communal_service_id]) AS number
    FROM cleaned_cells
    WHERE origin = 'register'
)
