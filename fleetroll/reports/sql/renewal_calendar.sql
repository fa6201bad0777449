WITH spellings AS (
    SELECT DISTINCT month(day)::INTEGER AS renewal_month,
           lower(unnest([monthname(day), strftime(day, '%b'), strftime(day, '%m'), strftime(day, '%-m')])) AS spelling
    FROM generate_series(DATE '2000-01-01', DATE '2000-12-01', INTERVAL 1 MONTH) months(day)
)
SELECT country, renewal_month, count(DISTINCT lr_no) AS vessels,
       count(DISTINCT lower(trim(client_name, ' '))) AS client_count
FROM fleet_list
LEFT JOIN spellings ON spelling = lower(trim(annual_sub_month, ' '))
WHERE lr_no IS NOT NULL AND status IS DISTINCT FROM 'Contract sent'
GROUP BY country, renewal_month
