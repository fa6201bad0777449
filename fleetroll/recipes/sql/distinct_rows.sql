SELECT first(row_id ORDER BY uploaded_on, row_id) AS row_id, min(uploaded_on) AS uploaded_on,
       * EXCLUDE (row_id, uploaded_on)
FROM (${cleaned_sheet})
GROUP BY ALL
