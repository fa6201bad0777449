SELECT lr_no AS imo_no,
       CASE WHEN status <> '' THEN status
            WHEN lr_no IN (SELECT lr_no FROM model_list) THEN 'transfer'
            ELSE project_type END AS label
FROM fleet_list
