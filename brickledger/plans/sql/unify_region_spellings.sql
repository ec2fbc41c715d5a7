SELECT region,
       first(region) OVER (PARTITION BY spelling ORDER BY count(*) DESC, region) AS usual_region,
       count(*) AS row_count,
       (sum(count(*)) OVER (PARTITION BY spelling))::BIGINT AS unified_count
FROM (SELECT region,
             trim(regexp_replace(lower(nfc_normalize(region)), '[ \x{A0}\t\r\n]+', ' ', 'g'), ' ')
                 AS spelling
      FROM clean_houses
      WHERE region IS NOT NULL)
GROUP BY region, spelling
