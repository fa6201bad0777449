SELECT r.imo_no, f.ship_name, status, manager_name, class1, note_flag, eco_flag
FROM fleet_list f
JOIN ship_register r ON r.imo_no = lr_no
JOIN case_summary c ON c.imo_no = lr_no
