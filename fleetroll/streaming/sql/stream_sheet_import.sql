SELECT DISTINCT * EXCLUDE (row_id, uploaded_on)
FROM (${cleaned_sheet})
