SELECT manager_name, manager_country, area,
       if(csi = 0, 0, round_even(enrolled_fee / csi * 100, 0) / 100) AS fee_per_ship
FROM (${line_totals})
