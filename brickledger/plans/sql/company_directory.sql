SELECT communal_service_id, first(name ORDER BY told DESC, name) AS company_name,
       sum(told)::BIGINT AS naming_rows, max(told) AS agreeing_rows
FROM (SELECT communal_service_id,
             regexp_extract(description,
                            '(?:^|\PL)((?:АО|ЖСК|ЗАО|МУП|ОАО|ООО|ТСЖ|ТСН|УК) «[^«»]+»)', 1) AS name,
             count(*) AS told
      FROM clean_houses
      GROUP BY ALL)
WHERE communal_service_id IS NOT NULL AND name <> ''
GROUP BY communal_service_id
