WITH edits AS (
    SELECT DISTINCT change_id, lr_no, changed_at,
           EXISTS (FROM ship_register WHERE imo_no = c.lr_no) AS registered,
           (SELECT min(ship_type)
            FROM ship_register r JOIN ship_types t ON t.type_detail IS NOT DISTINCT FROM r.type_detail
            WHERE imo_no = c.lr_no) AS ship_type,
           CASE WHEN status <> '' THEN status WHEN lr_no IN (SELECT lr_no FROM model_list) THEN 'transfer' END
               AS enrol_type
    FROM fleet_changes c
    WHERE change_kind <> 'delete'
)
SELECT *, coalesce((SELECT fee FROM fee_tariff WHERE fee_label = enrol_type),
                   (SELECT fee FROM fee_tariff WHERE fee_label = ship_type), 0) AS enrol_fee
FROM edits
