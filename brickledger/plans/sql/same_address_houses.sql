SELECT address_key, count(DISTINCT house_id) AS house_ids, count(*) AS row_count,
       min(house_id) AS first_house_id
FROM address_keys
GROUP BY address_key
HAVING count(DISTINCT house_id) > 1
