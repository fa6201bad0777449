WITH merged AS MATERIALIZED (${fleet_list_merge})
SELECT *
FROM (WITH fleet_list AS (FROM merged) SELECT * FROM (${vessel_detail}))
