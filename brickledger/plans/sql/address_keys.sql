SELECT house_id, address_key
FROM (SELECT house_id,
             trim(regexp_replace(replace(lower(full_address), 'ё', 'е'), '[^\p{L}\p{Nd}]+', ' ', 'g'))
                 AS address_key
      FROM clean_houses)
WHERE house_id IS NOT NULL AND address_key <> ''
