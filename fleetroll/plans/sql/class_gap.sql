SELECT manager_name, manager_country, area,
       csi_lr, not_csi_lr, enrol_lr_missing, cpe_lr_missing, jcob_ship_missing
FROM (${manager_summary})
