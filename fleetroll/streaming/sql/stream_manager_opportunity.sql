SELECT manager_name, manager_country, area, cohort,
       count(*) FILTER (status IS DISTINCT FROM 'Contract sent') AS csi,
       count(*) FILTER (status = 'Contract sent') AS cse,
       count(*) FILTER (cohort = 'client' AND class1 = 'LR' AND status = 'Contract sent') AS no_lr_ship,
       coalesce(sum(enrol_fee) FILTER (cohort = 'client' AND class1 = 'LR' AND status = 'Contract sent'), 0)::BIGINT
           AS enrol_lr_ship,
       count(*) FILTER (cohort = 'prospect' AND cob = 'Japan') AS jcob_lr_client
FROM office_detail JOIN (${manager_cohorts}) USING (manager_name)
WHERE manager_country IS NOT NULL AND area IS NOT NULL
GROUP BY manager_name, manager_country, area, cohort
