SELECT manager_name, manager_country, area, ship_rows, imo_no, cob
FROM (SELECT manager_name, manager_country, area, count(*) AS ship_rows FROM (${keyed_detail}) GROUP BY ALL)
LEFT JOIN (FROM office_detail WHERE class1 = 'LR') USING (manager_name, manager_country, area)
