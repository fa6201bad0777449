SELECT *
FROM fleet_changes
WHERE lr_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lr_no, changed_at ORDER BY change_id DESC) = 1
