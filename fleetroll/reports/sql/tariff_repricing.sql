WITH priced AS (
    SELECT *,
           coalesce((SELECT fee FROM fee_tariff WHERE fee_label = status),
                    (SELECT fee FROM fee_tariff WHERE fee_label = ship_type)) AS exact_price,
           coalesce((SELECT max(fee) FROM fee_tariff WHERE lower(trim(fee_label, ' ')) = lower(trim(status, ' '))),
                    (SELECT max(fee) FROM fee_tariff WHERE lower(trim(fee_label, ' ')) = lower(trim(ship_type, ' '))))
               AS folded_price
    FROM office_detail
)
SELECT area, ship_type, count(*) AS ship_rows,
       coalesce(sum(enrol_fee), 0)::BIGINT AS quoted_fee,
       coalesce(sum(exact_price), 0)::BIGINT AS tariff_fee,
       count(*) FILTER (exact_price IS NULL) AS unpriced_rows,
       coalesce(sum(folded_price), 0)::BIGINT AS folded_fee,
       count(*) FILTER (folded_price IS NULL) AS folded_unpriced_rows,
       count(*) FILTER (enrol_fee < coalesce(exact_price, 0)) AS below_tariff_rows
FROM priced
GROUP BY area, ship_type
