WITH RECURSIVE links AS (
    SELECT DISTINCT a.house_id AS here, b.house_id AS there
    FROM address_keys a JOIN address_keys b USING (address_key)
), reach(house_id, other) AS (
    SELECT house_id, house_id FROM clean_houses WHERE house_id IS NOT NULL
    UNION
    SELECT house_id, there FROM reach JOIN links ON other = here
)
SELECT house_id, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY house_id
