SELECT imo_no, manager_name, manager_country, class1, dob, gt,
       concat_ws(',',
                 if(trim(manager_name, ' ') <> '', NULL, 'manager_missing'),
                 if(trim(manager_country, ' ') <> '', NULL, 'country_missing'),
                 if(class1 IN ('AB', 'BV', 'CC', 'IR', 'KR', 'NK', 'OT', 'RI', 'VL', 'LR'), NULL, 'class_unlisted'),
                 if(regexp_full_match(dob::VARCHAR, '[0-9]{4}(0[1-9]|1[0-2])'), NULL, 'dob_invalid'),
                 if(gt > 0, NULL, 'tonnage_missing')) AS broken_rules
FROM ship_register
WHERE broken_rules <> ''
