SELECT row_id, uploaded_on,
       trim(regexp_replace(COLUMNS(* EXCLUDE (row_id, uploaded_on)), ${space_run_pattern}, ' ', 'g'), ' ')
FROM sheet_rows
