SELECT manager_name, manager_country, area, least(lr_rows, csi) AS csi_lr, greatest(lr_rows - csi, 0) AS not_csi_lr
FROM (${line_totals})
