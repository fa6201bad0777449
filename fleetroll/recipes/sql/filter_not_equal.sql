SELECT * FROM office_detail WHERE status IS DISTINCT FROM 'Contract sent'
