SELECT *
FROM office_detail
QUALIFY bool_or(class1 = 'LR' AND status IS DISTINCT FROM 'Contract sent')
            OVER (PARTITION BY manager_name, manager_country, area)
