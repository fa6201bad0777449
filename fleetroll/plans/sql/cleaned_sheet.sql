SELECT row_id, uploaded_on,
       trim(regexp_replace(coalesce(COLUMNS(* EXCLUDE (row_id, uploaded_on)), '0'),
                           ${space_run_pattern}, ' ', 'g'), ' ')
FROM sheet_rows
