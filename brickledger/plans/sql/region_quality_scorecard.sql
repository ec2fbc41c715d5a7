SELECT region, count(*) AS row_count,
       count(*) FILTER (is_empty) AS empty_rows,
       count(*) FILTER (bad_year) AS invalid_years,
       count(*) FILTER (square IS NULL) AS no_area,
       count(*) FILTER (lacks) AS lacking_required,
       count(*) FILTER (NOT (is_empty OR bad_year OR square IS NULL OR lacks)) / count(*)
           AS sound_share
FROM (SELECT *, (maintenance_year BETWEEN 1800 AND 2025) IS NOT TRUE AS bad_year,
             house_id IS NULL OR latitude IS NULL OR longitude IS NULL OR region IS NULL AS lacks
      FROM cleaned_cells
      WHERE origin = 'register')
GROUP BY region
