SELECT *, count(*) * count(*) AS joined_rows
FROM office_detail
WHERE class1 = 'LR' AND status IS DISTINCT FROM 'Contract sent'
GROUP BY ALL
