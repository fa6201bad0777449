WITH register AS (
    SELECT imo_no, trim(regexp_replace(COLUMNS(['manager_name', 'class1']), ${space_run_pattern}, ' ', 'g'), ' ')
    FROM ship_register
)
SELECT coalesce(s.imo_no, r.imo_no) AS imo_no,
       CASE WHEN r.imo_no IS NULL THEN 'sheet_only' WHEN s.imo_no IS NULL THEN 'register_only' ELSE 'both' END
           AS presence,
       s.row_id AS sheet_row_id,
       bool_or(lower(technical_manager) IS NOT DISTINCT FROM lower(manager_name))
           FILTER (s.imo_no = r.imo_no) AS manager_agrees,
       bool_or(lower(classgroup) IS NOT DISTINCT FROM lower(class1)) FILTER (s.imo_no = r.imo_no) AS class_agrees
FROM (${latest_sheet_rows}) s
FULL JOIN register r ON r.imo_no = s.imo_no
GROUP BY s.imo_no, r.imo_no, s.row_id
