-- Each change once, with the number of times it was delivered.
SELECT * EXCLUDE (origin, raw, markers, is_empty), count(*) AS deliveries
FROM cleaned_cells
WHERE origin = 'feed'
GROUP BY ALL
