WITH stays AS (
    SELECT lr_no, changed_at, if(change_kind = 'delete', '(deleted)', coalesce(nullif(status, ''), '(none)')) AS state
    FROM (${effective_changes})
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY lr_no ORDER BY changed_at)
), moves AS (
    SELECT lr_no, state AS from_state, lead(state) OVER timeline AS to_state,
           date_diff('microsecond', changed_at, lead(changed_at) OVER timeline) / 86400e6 AS days
    FROM stays
    WINDOW timeline AS (PARTITION BY lr_no ORDER BY changed_at)
)
SELECT from_state, to_state, count(*) AS moves, count(DISTINCT lr_no) AS vessels,
       avg(days) AS mean_days, median(days) AS median_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS move_share
FROM moves
WHERE to_state IS NOT NULL
GROUP BY from_state, to_state
