SELECT lr_no, status, seen_at
FROM (
    SELECT 1 AS load_no, lr_no, status, last_updated AS seen_at FROM fleet_list
    UNION ALL
    SELECT 2, lr_no, status, changed_at FROM fleet_changes
)
QUALIFY lr_no IS NULL
     OR row_number() OVER (PARTITION BY lr_no ORDER BY load_no, seen_at NULLS FIRST, status NULLS FIRST) = 1
