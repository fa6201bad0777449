SELECT manager_name, manager_country, area, if(csi > lr_rows, 'y', 'n') AS beyond_own_class
FROM (${line_totals})
