SELECT manager_name, manager_country, area,
       count(*) FILTER (class1 = 'LR') AS lr_rows,
       count(*) FILTER (status IS DISTINCT FROM 'Contract sent') AS csi,
       greatest(lr_rows - csi, 0) AS reported_gap,
       count(*) FILTER (class1 = 'LR' AND status = 'Contract sent') AS true_gap,
       coalesce(sum(enrol_fee) FILTER (class1 = 'LR' AND status = 'Contract sent'), 0)::BIGINT AS gap_fee,
       count(*) FILTER (class1 = 'LR' AND status = 'Contract sent' AND cob = 'Japan') AS gap_japan_built,
       if(true_gap = 0, 0, round_even(gap_fee / true_gap * 100, 0) / 100) AS gap_cpe
FROM office_detail
WHERE manager_name IS NOT NULL AND manager_country IS NOT NULL AND area IS NOT NULL
GROUP BY manager_name, manager_country, area
HAVING lr_rows > 0
