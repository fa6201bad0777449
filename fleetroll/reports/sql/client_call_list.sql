WITH ships AS (
    SELECT manager_name, imo_no, min(ship_name) AS ship_name, max(enrol_fee) AS enrol_fee,
           bool_or(cob IS NOT DISTINCT FROM 'Japan') AS japan_built
    FROM office_detail
    WHERE class1 = 'LR' AND status = 'Contract sent' AND imo_no IS NOT NULL
    GROUP BY manager_name, imo_no
)
SELECT ships.*,
       (row_number() OVER (PARTITION BY manager_name ORDER BY enrol_fee DESC NULLS LAST, imo_no))::INTEGER
           AS call_order,
       coalesce(sum(enrol_fee) OVER (PARTITION BY manager_name), 0)::BIGINT AS manager_open_fee,
       csi AS enrolled_rows
FROM ships JOIN (${manager_cohorts}) USING (manager_name)
WHERE cohort = 'client'
