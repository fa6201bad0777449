WITH final_runs AS (
    FROM (${effective_changes})
    QUALIFY bool_and(change_kind <> 'delete' AND status IS NOT DISTINCT FROM 'Contract sent')
                OVER (PARTITION BY lr_no ORDER BY changed_at DESC)
), offers AS (
    SELECT lr_no, first(client_name ORDER BY changed_at DESC) AS client_name, min(changed_at) AS sent_at,
           count(*) - 1 AS reminders
    FROM final_runs
    GROUP BY lr_no
)
SELECT * FROM (
    SELECT lr_no, client_name, (SELECT min(manager_name) FROM ship_register WHERE imo_no = lr_no) AS manager_name,
           sent_at,
           (date_diff('microsecond', sent_at, (SELECT max(changed_at) FROM fleet_changes)) // 86400000000)::INTEGER
               AS days_open,
           reminders
    FROM offers
)
WHERE days_open > 90
