WITH vessels AS (
    SELECT *, CASE WHEN regexp_full_match(approx_enrol_fee, ${number_pattern})
                    AND isfinite(try_cast(approx_enrol_fee AS DOUBLE))
                   THEN try_cast(approx_enrol_fee AS DOUBLE) END AS fee
    FROM (${latest_sheet_rows})
)
SELECT technical_manager, tech_manager_domicile, lr_region,
       count(*) AS vessels, count(*) FILTER (classgroup = 'LR') AS lr_vessels, count(fee) AS priced_vessels,
       coalesce(sum(fee), 0) AS total_fee, avg(fee) AS mean_fee
FROM vessels
WHERE technical_manager IS NOT NULL AND tech_manager_domicile IS NOT NULL AND lr_region IS NOT NULL
GROUP BY ALL
