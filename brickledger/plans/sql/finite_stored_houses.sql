SELECT * REPLACE (
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
    CASE WHEN isfinite(square) THEN square END AS square,
    CASE WHEN isfinite(communal_service_id) THEN communal_service_id END AS communal_service_id
)
FROM stored_houses
