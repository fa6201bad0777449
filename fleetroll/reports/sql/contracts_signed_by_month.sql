WITH written AS (
    SELECT lr_no, split_part(trim(contract_signed_date, ' '), ' ', 1) AS day
    FROM fleet_list
    WHERE lr_no IS NOT NULL
), vessels AS (
    SELECT date_trunc('month', min(try_strptime(day, ['%Y-%m-%d', '%m/%d/%Y']))) AS signed_in
    FROM written
    WHERE regexp_full_match(day, '(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}')
    GROUP BY lr_no
), months AS (
    SELECT unnest(generate_series(min(signed_in), max(signed_in), INTERVAL 1 MONTH))::DATE AS month_start
    FROM vessels
)
SELECT month_start, count(*) FILTER (signed_in = month_start) AS signed_vessels, count(*) AS running_total,
       count(*) FILTER (signed_in > month_start - INTERVAL 12 MONTH) AS trailing_year
FROM months JOIN vessels ON signed_in <= month_start
GROUP BY month_start
