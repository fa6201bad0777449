SELECT coalesce(COLUMNS(* EXCLUDE (last_updated, annual_sub_month)), '0'),
       last_updated, coalesce(annual_sub_month, '0') AS annual_sub_month
FROM fleet_list
