SELECT DISTINCT manager_name
FROM office_detail
WHERE manager_name IS NOT NULL AND status IS DISTINCT FROM 'Contract sent'
