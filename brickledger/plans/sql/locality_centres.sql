-- The lower medians of the points of each locality that are on the globe.
SELECT region, locality_name,
       list(latitude ORDER BY latitude)[ceil(count(*) / 2)::INT] AS centre_lat,
       list(longitude ORDER BY longitude)[ceil(count(*) / 2)::INT] AS centre_lon
FROM clean_houses
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY region, locality_name
