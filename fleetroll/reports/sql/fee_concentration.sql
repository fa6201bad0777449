WITH managers AS (
    SELECT manager_name, sum(enrol_fee)::BIGINT AS open_fee
    FROM office_detail
    WHERE status = 'Contract sent' AND enrol_fee > 0 AND manager_name IS NOT NULL
    GROUP BY manager_name
)
SELECT *, row_number() OVER ranking AS fee_rank,
       (sum(open_fee) OVER ranking)::BIGINT AS running_fee,
       sum(open_fee) OVER ranking / sum(open_fee) OVER () AS running_share,
       (sum(open_fee) OVER ranking - open_fee) * 5 < sum(open_fee) OVER () * 4 AS key_account
FROM managers
WINDOW ranking AS (ORDER BY open_fee DESC, manager_name)
