-- The accepted lines as typed rows, and whether a strict load would find fault with them.
WITH accepted AS (
    SELECT line_id, string_split(line_text, chr(9)) AS fields FROM export_lines
    WHERE len(string_split(line_text, chr(9))) = 12
), parsed AS (
    SELECT *,
           [CASE WHEN field <> '\N' THEN array_to_string(
                    [replace(replace(replace(part, '\t', chr(9)), '\n', chr(10)), '\r', chr(13))
                     FOR part IN string_split(field, '\\')], '\') END
            FOR field IN fields] AS texts,
           [CASE WHEN regexp_full_match(field, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                      AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
            FOR field IN fields] AS numbers
    FROM accepted
)
SELECT line_id, texts[1] AS house_id, numbers[2] AS latitude, numbers[3] AS longitude,
       try_cast(trunc(numbers[4]) AS INT) AS maintenance_year, numbers[5] AS square,
       try_cast(trunc(numbers[6]) AS INT) AS population, texts[7] AS region,
       texts[8] AS locality_name, texts[9] AS address, texts[10] AS full_address,
       numbers[11] AS communal_service_id, texts[12] AS description,
       list_count([latitude, longitude, maintenance_year, square, population, communal_service_id])
           < len([n FOR n IN [2, 3, 4, 5, 6, 11] IF fields[n] NOT IN ('\N', 'nan', 'inf')]) AS faulty
FROM parsed
