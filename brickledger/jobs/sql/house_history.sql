SELECT change_id, house_id,
       row_number() OVER (PARTITION BY house_id ORDER BY changed_at, change_id)::INT AS version_no,
       changed_at AS valid_from, valid_to,
       region, maintenance_year, square, population, communal_service_id
FROM (SELECT *, lead(changed_at) OVER (PARTITION BY house_id ORDER BY changed_at, change_id)
                    AS valid_to
      FROM distinct_changes
      WHERE house_id IS NOT NULL)
WHERE change_kind <> 'delete'
