SELECT CASE grouping(area, manager_country) WHEN 0 THEN 'country' WHEN 1 THEN 'area' ELSE 'total' END
           AS rollup_level,
       area, manager_country,
       count(*) FILTER (status IS DISTINCT FROM 'Contract sent') AS csi,
       count(*) FILTER (status = 'Contract sent') AS cse,
       count(*) FILTER (class1 = 'LR') AS lr_rows,
       count(DISTINCT imo_no) AS vessels,
       count(DISTINCT manager_name) AS managers,
       coalesce(sum(enrol_fee) FILTER (status = 'Contract sent'), 0)::BIGINT AS open_fee,
       coalesce(sum(enrol_fee) FILTER (status IS DISTINCT FROM 'Contract sent'), 0)::BIGINT AS enrolled_fee
FROM office_detail
GROUP BY ROLLUP (area, manager_country)
