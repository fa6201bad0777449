SELECT manager_name, manager_country, area, avg(enrol_fee) AS mean_fee
FROM (${keyed_detail})
GROUP BY ALL
