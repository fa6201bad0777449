WITH copies AS (
    SELECT *, count(*) AS m, coalesce(enrol_fee, 0) AS fee
    FROM office_detail
    WHERE class1 = 'LR' AND status IS DISTINCT FROM 'Contract sent'
      AND manager_name IS NOT NULL AND manager_country IS NOT NULL AND area IS NOT NULL
    GROUP BY ALL
)
SELECT manager_name, manager_country, area,
       count(*) AS distinct_rows, sum(m)::BIGINT AS ship_rows, sum(m * m)::BIGINT AS joined_rows,
       sum(fee)::BIGINT AS fee_once, sum(fee * m)::BIGINT AS fee_plain, sum(fee * m * m)::BIGINT AS fee_reported
FROM copies
GROUP BY ALL
HAVING max(m) > 1
