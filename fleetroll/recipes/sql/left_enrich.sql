SELECT imo_no, ship_name, model_ref, modified_at
FROM ship_register LEFT JOIN model_list ON lr_no = imo_no
