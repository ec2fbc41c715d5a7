-- The stored table after all changes, with the change that wrote each row.
WITH latest AS (
    SELECT * FROM distinct_changes
    WHERE house_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * EXCLUDE (changed_at, received_at, change_kind, deliveries)
FROM latest WHERE change_kind <> 'delete'
UNION ALL BY NAME
SELECT * FROM finite_stored_houses ANTI JOIN latest USING (house_id)
