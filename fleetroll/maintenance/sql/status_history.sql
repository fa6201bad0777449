WITH states AS (
    SELECT lr_no, changed_at, status,
           if(change_kind = 'delete', 'unlisted', coalesce('listed as ' || status, 'listed')) AS state
    FROM (${effective_changes})
), entries AS (
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY lr_no ORDER BY changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY lr_no ORDER BY changed_at) AS valid_to
    FROM entries
)
SELECT lr_no, (row_number() OVER (PARTITION BY lr_no ORDER BY changed_at))::INTEGER AS version_no,
       status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE state <> 'unlisted'
