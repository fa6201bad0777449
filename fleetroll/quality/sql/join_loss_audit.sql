SELECT lr_no, ship_name, client_name, status,
       CASE WHEN lr_no IS NULL THEN 'no_number'
            WHEN NOT EXISTS (FROM ship_register WHERE imo_no = lr_no) THEN 'not_registered'
            WHEN NOT EXISTS (FROM case_summary WHERE imo_no = lr_no) THEN 'no_case'
            WHEN NOT EXISTS (FROM ship_register r
                             JOIN country_areas a ON a.manager_country IS NOT DISTINCT FROM r.manager_country
                             WHERE imo_no = lr_no) THEN 'country_unmapped'
            WHEN NOT EXISTS (FROM ship_register r
                             JOIN ship_types t ON t.type_detail IS NOT DISTINCT FROM r.type_detail
                             WHERE imo_no = lr_no) THEN 'type_unmapped' END AS reason
FROM fleet_list
WHERE reason IS NOT NULL
