WITH with_enrolled_sister AS (
    SELECT DISTINCT r.imo_no
    FROM ship_register r
    JOIN ship_register sister ON sister.glimo = r.glimo AND sister.imo_no <> r.imo_no
    JOIN fleet_list f ON f.lr_no = sister.imo_no AND f.status IS DISTINCT FROM 'Contract sent'
), flagged AS (
    SELECT * REPLACE (if(imo_no IN (SELECT lr_no FROM model_list), 'Y', 'N') AS transfer,
                      if(imo_no IN (FROM with_enrolled_sister), 'Y', 'N') AS enrolled_sister)
    FROM (${vessel_detail})
), labelled AS (
    SELECT * REPLACE (CASE WHEN status <> '' THEN status
                           WHEN transfer = 'Y' THEN 'transfer'
                           WHEN enrolled_sister = 'Y' THEN 'enrolled_sister'
                           ELSE sister_role END AS enrol_type)
    FROM flagged
)
SELECT * REPLACE (coalesce((SELECT fee FROM fee_tariff WHERE fee_label = enrol_type),
                           (SELECT fee FROM fee_tariff WHERE fee_label = ship_type), 0) AS enrol_fee)
FROM labelled
