SELECT house_id, region, square,
       rank() OVER (PARTITION BY region ORDER BY square DESC) AS area_rank,
       cume_dist() OVER (PARTITION BY region ORDER BY square) AS share_not_larger
FROM clean_houses
WHERE square IS NOT NULL
