WITH ships AS (
    SELECT *, bool_and(status IS NOT DISTINCT FROM 'Contract sent' AND class1 IS DISTINCT FROM 'LR')
                  OVER (PARTITION BY manager_name) AS prospect
    FROM office_detail
), corrections AS (
    SELECT manager_name, manager_country, area,
           count(*) AS all_rows,
           count(*) FILTER (ship_type = 'Yacht') AS yachts,
           coalesce(sum(enrol_fee) FILTER (class1 = 'LR' AND status IS DISTINCT FROM 'Contract sent'),
                    0)::BIGINT AS lr_fees,
           count(*) FILTER (prospect) AS offers,
           coalesce(sum(enrol_fee) FILTER (prospect), 0)::BIGINT AS offer_fees
    FROM ships
    GROUP BY ALL
)
SELECT s.* REPLACE (
           yachts AS type_yacht,
           fleet_total - type_yacht + yachts AS fleet_total,
           lr_fees AS enrol_lr_missing,
           if(not_csi_lr = 0, 0, round_even(lr_fees / not_csi_lr * 100, 0) / 100) AS cpe_lr_missing,
           if(csi = all_rows, 'y', 'n') AS all_csi,
           if(class_lr = all_rows, 'y', 'n') AS all_lr,
           offers AS no_lr_client,
           offer_fees AS enrol_lr_client,
           if(offers = 0, 0, round_even(offer_fees / offers * 100, 0) / 100) AS cpe_lr_client)
FROM (${manager_summary}) s
JOIN corrections USING (manager_name, manager_country, area)
