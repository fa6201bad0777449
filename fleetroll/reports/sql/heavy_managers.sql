SELECT manager_name, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM ship_register
WHERE manager_name IS NOT NULL
GROUP BY manager_name
QUALIFY estimated_rows * 200 >= total_rows
