SELECT lr_no, ship_name, status,
       if(lr_no IN (SELECT lr_no FROM model_list), 'Y', 'N') AS transfer,
       if(lr_no IN (SELECT imo_no FROM ship_register), 'Y', 'N') AS registered,
       if(lr_no IN (SELECT imo_no FROM case_summary), 'Y', 'N') AS has_case,
       (SELECT first(model_ref ORDER BY modified_at DESC NULLS LAST, model_ref DESC NULLS LAST)
        FROM model_list m WHERE m.lr_no = f.lr_no) AS model_ref
FROM fleet_list f
