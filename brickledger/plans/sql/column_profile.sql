SELECT column_name,
       count(*) FILTER (is_missing) AS missing_cells,
       count(*) FILTER (NOT is_missing AND text IS NULL AND number IS NULL) AS unreadable_cells,
       count(DISTINCT text) + count(DISTINCT number) AS distinct_values,
       min(number) AS min_value, max(number) AS max_value,
       (max(length(cell)) FILTER (NOT is_missing))::INT AS max_length
FROM (SELECT column_name FROM (DESCRIBE register_rows))
LEFT JOIN register_cells USING (column_name)
GROUP BY column_name
