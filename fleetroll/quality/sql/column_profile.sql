SELECT column_name,
       CASE WHEN filled = 0 OR max_length > 255 THEN 'TEXT'
            WHEN int_values = filled THEN 'INT'
            WHEN number_values = filled THEN 'FLOAT'
            ELSE 'VARCHAR(255)' END AS sql_type,
       filled, int_values, number_values, max_length
FROM (
    SELECT column_name, count(cell) AS filled,
           count(try_cast(cell AS INTEGER)) FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) AS int_values,
           count(*) FILTER (regexp_full_match(cell, ${number_pattern})
                            AND isfinite(try_cast(cell AS DOUBLE))) AS number_values,
           max(length(cell)) AS max_length
    FROM (SELECT profiled.* FROM (SELECT 1) LEFT JOIN profiled ON true)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
