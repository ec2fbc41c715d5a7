SELECT house_id, change_id, region, maintenance_year, square, population FROM merged_houses
