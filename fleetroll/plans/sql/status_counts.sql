SELECT manager_name, manager_country, area, csi, cse
FROM (${manager_summary})
