SELECT *, CASE WHEN regexp_full_match(approx_enrol_fee, ${number_pattern})
                AND isfinite(try_cast(approx_enrol_fee AS DOUBLE))
               THEN try_cast(approx_enrol_fee AS DOUBLE) END AS fee
FROM (
    SELECT * REPLACE (
               regexp_replace(technical_manager, ${outer_space_pattern}, '', 'g') AS technical_manager,
               regexp_replace(ship_type_profile_main, ${outer_space_pattern}, '', 'g') AS ship_type_profile_main,
               regexp_replace(classgroup, ${outer_space_pattern}, '', 'g') AS classgroup,
               regexp_replace(approx_enrol_fee, ${outer_space_pattern}, '', 'g') AS approx_enrol_fee)
    FROM sheet_rows
)
