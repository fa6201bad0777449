SELECT imo_no, column_name, count(DISTINCT cell) AS distinct_values,
       string_agg(DISTINCT cell, '|' ORDER BY cell) AS value_list, count(*) FILTER (cell IS NULL) AS null_rows
FROM (SELECT * REPLACE (gt::VARCHAR AS gt, dob::VARCHAR AS dob, glimo::VARCHAR AS glimo) FROM ship_register)
UNPIVOT INCLUDE NULLS (
    cell FOR column_name
    IN (ship_name, manager_name, manager_country, type_detail, class1, gb_owner, gt, dob, glimo)
)
GROUP BY imo_no, column_name
HAVING distinct_values > 1
