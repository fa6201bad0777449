SELECT * FROM office_detail WHERE manager_name IN (${distinct_keys})
