SELECT * FROM office_detail WHERE class1 = 'LR' AND status = 'Contract sent'
