SELECT manager_name, manager_country, area, count(*) AS ship_rows,
       coalesce(sum(enrol_fee) FILTER (status = 'Contract sent'), 0)::BIGINT AS open_fee
FROM (${keyed_detail})
GROUP BY ALL
