SELECT area, ship_type, count(DISTINCT imo_no) AS vessels,
       count(DISTINCT lr_no) FILTER (status IS DISTINCT FROM 'Contract sent') AS enrolled,
       count(DISTINCT lr_no) - enrolled AS offered,
       vessels - count(DISTINCT lr_no) AS untouched,
       enrolled / vessels AS enrolled_share
FROM ship_register r
LEFT JOIN country_areas a ON a.manager_country IS NOT DISTINCT FROM r.manager_country
LEFT JOIN ship_types t ON t.type_detail IS NOT DISTINCT FROM r.type_detail
LEFT JOIN fleet_list ON lr_no = imo_no
GROUP BY area, ship_type
