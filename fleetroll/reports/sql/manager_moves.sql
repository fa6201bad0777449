WITH squeezed AS (
    SELECT row_id, uploaded_on,
           trim(regexp_replace(COLUMNS(* EXCLUDE (row_id, uploaded_on)), ${space_run_pattern}, ' ', 'g'), ' ')
    FROM sheet_rows
), kept AS (
    SELECT *, split_part(imo_no, '.', 1)::BIGINT AS vessel
    FROM squeezed
    WHERE regexp_full_match(imo_no, '[0-9]{1,18}(\.0)?') AND technical_manager <> ''
    QUALIFY row_number() OVER (PARTITION BY vessel, uploaded_on ORDER BY row_id DESC) = 1
)
SELECT vessel AS imo_no, uploaded_on, lag(uploaded_on) OVER history AS previous_uploaded_on,
       lag(technical_manager) OVER history AS previous_manager, technical_manager AS new_manager,
       ship_name, tech_manager_domicile, lr_region, row_id
FROM kept
WINDOW history AS (PARTITION BY vessel ORDER BY uploaded_on)
QUALIFY lower(previous_manager) <> lower(new_manager)
