WITH quotes AS (
    FROM office_detail WHERE enrol_fee > 0
), quartiles AS (
    SELECT ship_type,
           list(enrol_fee ORDER BY enrol_fee)[(count(*) + 3) // 4] AS lower_quartile,
           list(enrol_fee ORDER BY enrol_fee)[(3 * count(*) + 3) // 4] AS upper_quartile
    FROM quotes
    GROUP BY ship_type
)
SELECT imo_no, manager_name, ship_type, enrol_fee, lower_quartile, upper_quartile,
       CASE WHEN enrol_fee > upper_quartile + 1.5 * (upper_quartile - lower_quartile) THEN 'high'
            WHEN enrol_fee < lower_quartile - 1.5 * (upper_quartile - lower_quartile) THEN 'low' END AS direction
FROM quotes JOIN quartiles USING (ship_type)
WHERE direction IS NOT NULL
