WITH classic_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${manager_summary}))
    UNPIVOT INCLUDE NULLS (classic FOR figure IN (COLUMNS(* EXCLUDE (manager_name, manager_country, area))))
), corrected_cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${manager_summary_corrected}))
    UNPIVOT INCLUDE NULLS (corrected FOR figure IN (COLUMNS(* EXCLUDE (manager_name, manager_country, area))))
)
SELECT *
FROM classic_cells JOIN corrected_cells USING (manager_name, manager_country, area, figure)
WHERE classic IS DISTINCT FROM corrected
