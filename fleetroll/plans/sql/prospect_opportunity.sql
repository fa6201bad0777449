SELECT manager_name, manager_country, area, no_lr_client, enrol_lr_client, cpe_lr_client, jcob_lr_client
FROM (${manager_summary})
