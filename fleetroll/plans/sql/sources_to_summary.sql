WITH office_detail AS (${vessel_detail})
SELECT * FROM (${manager_summary})
