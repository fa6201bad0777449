WITH edits AS (
    SELECT *, CASE WHEN change_kind = 'delete' THEN 'deleted' WHEN status = 'Contract sent' THEN 'cse' ELSE 'csi' END
                  AS state
    FROM fleet_changes
    WHERE lr_no IS NOT NULL
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(changed_at)), max(changed_at), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM edits
), vessels AS (
    SELECT month_start,
           first(state ORDER BY changed_at DESC, change_id DESC) AS actual,
           first(state ORDER BY changed_at DESC, change_id DESC)
               FILTER (received_at < month_start + INTERVAL 1 MONTH) AS as_known
    FROM months JOIN edits ON changed_at < month_start + INTERVAL 1 MONTH
    GROUP BY month_start, lr_no
)
SELECT month_start, count(*) FILTER (actual = 'csi') AS csi, count(*) FILTER (actual = 'cse') AS cse,
       count(*) FILTER (actual = 'deleted') AS deleted, count(*) FILTER (as_known = 'csi') AS csi_as_known
FROM vessels
GROUP BY month_start
