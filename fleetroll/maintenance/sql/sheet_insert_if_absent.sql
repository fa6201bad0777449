SELECT *
FROM (${cleaned_sheet})
QUALIFY row_number() OVER (PARTITION BY technical_manager, tech_manager_domicile, lr_region
                           ORDER BY uploaded_on, row_id) = 1
