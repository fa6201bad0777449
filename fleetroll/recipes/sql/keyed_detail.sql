SELECT *
FROM office_detail
WHERE manager_name IS NOT NULL AND manager_country IS NOT NULL AND area IS NOT NULL
