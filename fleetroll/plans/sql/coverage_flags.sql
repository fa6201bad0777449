SELECT manager_name, manager_country, area, all_csi, all_lr
FROM (${manager_summary})
