SELECT imo_no, r.manager_country, r.type_detail, area, ship_type
FROM ship_register r
JOIN country_areas a ON a.manager_country IS NOT DISTINCT FROM r.manager_country
JOIN ship_types t ON t.type_detail IS NOT DISTINCT FROM r.type_detail
