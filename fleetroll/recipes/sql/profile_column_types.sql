WITH profiled AS (SELECT COLUMNS(*)::VARCHAR FROM office_detail)
SELECT * FROM (${column_profile})
