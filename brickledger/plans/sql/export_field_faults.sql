SELECT line_id, column_name, field
FROM (SELECT line_id,
             unnest(['latitude', 'longitude', 'maintenance_year', 'square', 'population',
                     'communal_service_id']) AS column_name,
             unnest(list_select(string_split(line_text, chr(9)), [2, 3, 4, 5, 6, 11])) AS field,
             unnest([latitude, longitude, maintenance_year, square, population,
                     communal_service_id]) AS number
      FROM decoded_lines JOIN export_lines USING (line_id))
WHERE number IS NULL AND field NOT IN ('\N', 'nan', 'inf')
