WITH dated AS (
    SELECT region, maintenance_year // 10 * 10 AS decade, square
    FROM clean_houses
    WHERE maintenance_year BETWEEN 1800 AND 2025
), spans AS (
    SELECT region, unnest(generate_series(min(decade), max(decade), 10))::INT AS decade
    FROM dated
    GROUP BY region
), counts AS (
    SELECT spans.region, spans.decade, count(dated.decade) AS row_count,
           coalesce(sum(square), 0) AS built_square
    FROM spans
    LEFT JOIN dated ON spans.region IS NOT DISTINCT FROM dated.region AND spans.decade = dated.decade
    GROUP BY ALL
)
SELECT *, (sum(row_count) OVER so_far)::BIGINT AS running_count,
       sum(row_count) OVER so_far / sum(row_count) OVER (PARTITION BY region) AS running_share
FROM counts
WINDOW so_far AS (PARTITION BY region ORDER BY decade)
