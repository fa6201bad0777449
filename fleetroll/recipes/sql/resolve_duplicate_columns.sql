SELECT imo_no, f.ship_name, status, manager_name
FROM fleet_list f JOIN ship_register ON imo_no = lr_no
