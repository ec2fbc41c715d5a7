WITH keyed AS (
    SELECT *, trim(regexp_replace(
                  replace(lower(coalesce(region, split_part(full_address, ',', 1))), 'ё', 'е'),
                  '[^\p{L}\p{Nd}]+', ' ', 'g')) AS name_key,
           count(*) OVER (PARTITION BY region) AS spelled_so
    FROM clean_houses
), known AS (
    SELECT name_key, first(region ORDER BY spelled_so DESC, region) AS filled_region
    FROM keyed
    WHERE region IS NOT NULL AND name_key <> ''
    GROUP BY name_key
)
SELECT house_id, full_address, filled_region
FROM keyed LEFT JOIN known USING (name_key)
WHERE region IS NULL
