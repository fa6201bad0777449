WITH used AS (
    FROM (${stripped_sheet}) WHERE lr_region IS NOT NULL AND tech_manager_domicile IS NOT NULL
), cells AS (
    SELECT lr_region, tech_manager_domicile, side, label, count(*) AS ship_rows
    FROM used UNPIVOT (label FOR side IN (ship_type_profile_main AS 'ship', classgroup AS 'class'))
    GROUP BY ALL
), headings AS (
    SELECT *, (row_number() OVER (ORDER BY side DESC, label))::INTEGER AS column_no,
           if(count(*) OVER (PARTITION BY label) > 1, label || '_' || side, label) AS column_name
    FROM (SELECT DISTINCT side, label FROM cells)
)
SELECT lr_region, tech_manager_domicile, column_no, side, column_name, coalesce(ship_rows, 0) AS ship_rows,
       (sum(cells.ship_rows) OVER (PARTITION BY lr_region, tech_manager_domicile, side))::BIGINT AS side_total
FROM (SELECT DISTINCT lr_region, tech_manager_domicile FROM cells)
JOIN headings ON true
LEFT JOIN cells USING (lr_region, tech_manager_domicile, side, label)
