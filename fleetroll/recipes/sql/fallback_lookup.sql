SELECT imo_no, status, ship_type,
       coalesce((SELECT fee FROM fee_tariff WHERE fee_label = status),
                (SELECT fee FROM fee_tariff WHERE fee_label = ship_type), 0) AS tariff_fee
FROM office_detail
