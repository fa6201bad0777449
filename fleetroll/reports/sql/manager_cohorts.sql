SELECT manager_name,
       CASE WHEN csi > 0 THEN 'client' WHEN lr_rows > 0 THEN 'class_only' ELSE 'prospect' END AS cohort,
       * EXCLUDE (manager_name)
FROM (
    SELECT manager_name,
           count(*) FILTER (status IS DISTINCT FROM 'Contract sent') AS csi,
           count(*) FILTER (status = 'Contract sent') AS cse,
           count(*) FILTER (class1 = 'LR') AS lr_rows,
           count(DISTINCT imo_no) AS vessels,
           count(DISTINCT manager_country) AS countries,
           coalesce(sum(enrol_fee) FILTER (status = 'Contract sent'), 0)::BIGINT AS open_fee
    FROM office_detail
    WHERE manager_name IS NOT NULL
    GROUP BY manager_name
)
