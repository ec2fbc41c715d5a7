WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(changed_at)))::DATE AS changed_month
    FROM distinct_changes
), months AS (
    SELECT DISTINCT changed_month AS month_start FROM dated
), latest AS (
    SELECT * FROM months JOIN dated ON changed_month <= month_start
    WHERE house_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_start, house_id ORDER BY changed_at DESC, change_id DESC) = 1
), states AS (
    SELECT month_start, region, population FROM latest WHERE change_kind <> 'delete'
    UNION ALL
    SELECT month_start, region, population
    FROM (SELECT *, unnest((SELECT list(month_start) FROM months)) AS month_start
          FROM stored_houses)
    ANTI JOIN latest USING (month_start, house_id)
)
SELECT month_start, region, count(*) AS row_count, sum(population)::BIGINT AS total_population
FROM states
GROUP BY ALL
