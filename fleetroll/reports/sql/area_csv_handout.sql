SELECT imo_no,
       nullif(manager_name, '') AS manager_name, nullif(manager_country, '') AS manager_country,
       nullif(area, '') AS area, nullif(client_name, '') AS client_name, nullif(ship_name, '') AS ship_name,
       nullif(ship_type, '') AS ship_type, nullif(class1, '') AS class1, gt, dob,
       nullif(cob, '') AS cob, nullif(status, '') AS status, enrol_fee
FROM office_detail
