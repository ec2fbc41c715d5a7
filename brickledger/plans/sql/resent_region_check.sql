SELECT region, sum(table_rows)::BIGINT AS table_rows, sum(source_rows)::BIGINT AS source_rows,
       bool_and(table_rows = source_rows) AS in_sync
FROM stored_and_resent_copies
GROUP BY region
