SELECT region, locality_name, sum(held)::BIGINT AS managed_rows, count(*) AS companies,
       first(communal_service_id ORDER BY held DESC, communal_service_id) AS leading_company,
       max(part) AS leading_share, sum(part * part) AS concentration
FROM (SELECT region, locality_name, communal_service_id, count(*) AS held,
             count(*) / sum(count(*)) OVER (PARTITION BY region, locality_name) AS part
      FROM clean_houses
      WHERE region IS NOT NULL AND locality_name IS NOT NULL AND communal_service_id IS NOT NULL
      GROUP BY region, locality_name, communal_service_id)
GROUP BY region, locality_name
