SELECT manager_name, gb_owner, imo_no, ship_name FROM ship_register
