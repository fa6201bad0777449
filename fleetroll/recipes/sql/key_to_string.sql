SELECT row_id, regexp_replace(imo_no, '^(-?[0-9]+)\.0$', '\1') AS vessel_key FROM sheet_rows
