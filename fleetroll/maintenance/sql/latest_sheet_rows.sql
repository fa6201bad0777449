SELECT * REPLACE (split_part(imo_no, '.', 1)::BIGINT AS imo_no)
FROM (
    SELECT row_id, uploaded_on,
           trim(regexp_replace(COLUMNS(* EXCLUDE (row_id, uploaded_on)), ${space_run_pattern}, ' ', 'g'), ' ')
    FROM sheet_rows
) squeezed
WHERE regexp_full_match(squeezed.imo_no, '[0-9]{1,18}(\.0)?')
QUALIFY row_number() OVER (PARTITION BY split_part(squeezed.imo_no, '.', 1)::BIGINT
                           ORDER BY uploaded_on DESC, row_id DESC) = 1
