WITH unlisted AS (
    SELECT imo_no, manager_name,
           (SELECT min(ship_type) FROM ship_types t WHERE t.type_detail IS NOT DISTINCT FROM r.type_detail)
               AS ship_type,
           if(imo_no IN (SELECT lr_no FROM model_list), 'transfer', sister_role) AS enrol_type
    FROM (${register_roles}) r
    WHERE NOT EXISTS (FROM fleet_list WHERE lr_no = imo_no)
)
SELECT unlisted.*, coalesce(by_enrolment.fee, by_type.fee, 0) AS enrol_fee,
       CASE WHEN by_enrolment.fee IS NOT NULL THEN 'enrol_type'
            WHEN by_type.fee IS NOT NULL THEN 'ship_type'
            ELSE 'default' END AS priced_by
FROM unlisted
LEFT JOIN fee_tariff by_enrolment ON by_enrolment.fee_label = enrol_type
LEFT JOIN fee_tariff by_type ON by_type.fee_label = ship_type
