SELECT f.lr_no, f.ship_name,
       if(c.lr_no IS NULL, f.client_name, c.client_name) AS client_name,
       if(c.lr_no IS NULL, f.status, c.status) AS status,
       f.contract_signed_date,
       coalesce(c.changed_at, f.last_updated) AS last_updated
FROM fleet_list f
LEFT JOIN (${newest_changes}) c
       ON c.lr_no = f.lr_no AND (f.last_updated IS NULL OR f.last_updated < c.changed_at)
WHERE c.change_kind IS DISTINCT FROM 'delete'
UNION ALL
SELECT lr_no, NULL, client_name, status, NULL, changed_at
FROM (${newest_changes}) c
WHERE change_kind <> 'delete' AND NOT EXISTS (FROM fleet_list f WHERE f.lr_no = c.lr_no)
