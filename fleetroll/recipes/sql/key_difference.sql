SELECT manager_name FROM office_detail
EXCEPT
SELECT manager_name FROM office_detail WHERE status IS DISTINCT FROM 'Contract sent' OR class1 = 'LR'
