SELECT manager_name, manager_country, area, count(*) FILTER (cob = 'Japan') AS japan_built_rows
FROM (${keyed_detail})
GROUP BY ALL
