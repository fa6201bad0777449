WITH vessels AS (
    SELECT manager_name, max(gt) AS gt,
           date_diff('month', make_date(min(dob) // 100, min(dob) % 100, 1), DATE '2025-12-01') AS age
    FROM ship_register
    WHERE manager_name IS NOT NULL AND dob BETWEEN 100001 AND 202512 AND dob % 100 BETWEEN 1 AND 12
    GROUP BY manager_name, imo_no
)
SELECT manager_name, count(*) AS vessels, count(*) FILTER (age >= 240) AS old_vessels,
       avg(age) AS mean_age, median(age) AS median_age,
       sum(age * gt::DOUBLE) FILTER (gt > 0) / sum(gt) FILTER (gt > 0) AS weighted_age
FROM vessels
GROUP BY manager_name
