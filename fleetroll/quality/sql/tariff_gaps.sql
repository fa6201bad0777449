WITH counts AS (
    SELECT ship_type, count(DISTINCT imo_no) AS vessels,
           count(DISTINCT imo_no) FILTER (imo_no IN (SELECT lr_no FROM fleet_list)) AS listed_vessels
    FROM ship_types t
    LEFT JOIN ship_register r ON r.type_detail IS NOT DISTINCT FROM t.type_detail
    WHERE ship_type IS NOT NULL
    GROUP BY ship_type
)
SELECT ship_type, vessels, listed_vessels, own.fee, max(twin.fee) AS twin_fee,
       CASE WHEN own.fee IS NULL AND count(twin.fee) = 0 THEN 'missing'
            WHEN own.fee IS NULL THEN 'misspelt'
            WHEN bool_or(twin.fee <> own.fee) THEN 'conflict'
            ELSE 'ok' END AS finding
FROM counts
LEFT JOIN fee_tariff own ON own.fee_label = ship_type
LEFT JOIN fee_tariff twin
       ON twin.fee_label <> ship_type AND lower(trim(twin.fee_label, ' ')) = lower(trim(ship_type, ' '))
GROUP BY ship_type, vessels, listed_vessels, own.fee
