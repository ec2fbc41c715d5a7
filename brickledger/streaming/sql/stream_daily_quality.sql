SELECT make_timestamp(epoch_us(changed_at))::DATE AS changed_day,
       count(*) FILTER (change_kind <> 'delete') AS upserts,
       count(*) FILTER (change_kind = 'delete') AS deletes,
       count(*) FILTER (house_id IS NULL) AS no_house_id,
       count(*) FILTER (change_kind <> 'delete'
                        AND (maintenance_year BETWEEN 1800 AND 2025) IS NOT TRUE) AS invalid_years,
       count(*) FILTER (change_kind <> 'delete' AND square IS NULL) AS no_area
FROM distinct_changes
GROUP BY ALL
