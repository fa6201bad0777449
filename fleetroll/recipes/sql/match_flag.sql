SELECT imo_no, ship_name, model_ref, modified_at, if(lr_no IS NULL, 'N', 'Y') AS transfer
FROM ship_register LEFT JOIN model_list ON lr_no = imo_no
