SELECT manager_name, manager_country, area, no_lr_ship, enrol_lr_ship, cpe_lr_ship, jcob_lr_ship
FROM (${manager_summary})
