SELECT *
FROM fleet_changes
WHERE lr_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lr_no ORDER BY changed_at DESC, change_id DESC) = 1
