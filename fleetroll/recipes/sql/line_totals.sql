SELECT manager_name, manager_country, area,
       count(*) FILTER (status IS DISTINCT FROM 'Contract sent') AS csi,
       count(*) FILTER (class1 = 'LR') AS lr_rows,
       coalesce(sum(enrol_fee) FILTER (status IS DISTINCT FROM 'Contract sent'), 0) AS enrolled_fee
FROM (${keyed_detail})
GROUP BY ALL
