SELECT manager_name, manager_country, area, count(*) AS ship_rows
FROM office_detail
GROUP BY ALL
ORDER BY manager_name NULLS LAST, manager_country NULLS LAST, area NULLS LAST
