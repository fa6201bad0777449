SELECT *,
       CASE WHEN glimo IS NOT NULL THEN count(*) OVER sisters END AS group_size,
       CASE WHEN glimo IS NULL THEN NULL
            WHEN count(*) OVER sisters = 1 THEN 'Lead'
            WHEN count(*) OVER sisters = 2 THEN if(dob = min(dob) OVER sisters, 'Lead', 'Sister')
            ELSE if(dob = max(dob) OVER sisters, 'Sister', 'Lead') END AS sister_role
FROM ship_register
WINDOW sisters AS (PARTITION BY glimo)
