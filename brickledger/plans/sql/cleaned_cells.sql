-- The register, the change feed and the resent rows with typed cells, beside the raw ones.
WITH raw_rows AS (
    SELECT 'register' AS origin, * FROM register_rows
    UNION ALL BY NAME
    SELECT 'feed' AS origin, * FROM register_changes
    UNION ALL BY NAME
    SELECT 'resent' AS origin, * FROM resent_rows
), rules AS (
    SELECT *, raw_rows AS raw,
           replace(replace(square, ' ', ''), ',', '.') AS plain_square,
           '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*' AS number,
           ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS markers
    FROM raw_rows
), parsed AS (
    SELECT *,
           [CASE WHEN cell NOT IN markers THEN cell END
            FOR cell IN [house_id, region, locality_name, address, full_address, description,
                         latitude, longitude]] AS texts,
           [CASE WHEN regexp_full_match(cell, number) AND isfinite(try_cast(cell AS DOUBLE))
                 THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [latitude, longitude, maintenance_year, plain_square, population,
                         communal_service_id]] AS numbers
    FROM rules
)
SELECT texts[1] AS house_id, numbers[1] AS latitude, numbers[2] AS longitude,
       try_cast(trunc(numbers[3]) AS INT) AS maintenance_year, numbers[4] AS square,
       try_cast(trunc(numbers[5]) AS INT) AS population, texts[2] AS region,
       texts[3] AS locality_name, texts[4] AS address, texts[5] AS full_address,
       numbers[6] AS communal_service_id, texts[6] AS description,
       coalesce(texts[1], texts[7], texts[8]) IS NULL AS is_empty,
       origin, raw, markers, change_id, changed_at, received_at, change_kind
FROM parsed
