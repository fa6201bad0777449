WITH one_ship AS MATERIALIZED (
    SELECT imo_no, list_mode(list_sort(list(COLUMNS(* EXCLUDE imo_no)))) FROM ship_register GROUP BY imo_no
), one_case AS MATERIALIZED (
    SELECT imo_no, list_mode(list_sort(list(COLUMNS(* EXCLUDE imo_no)))) FROM case_summary GROUP BY imo_no
), one_area AS MATERIALIZED (
    SELECT manager_country, list_mode(list_sort(list(area))) AS area FROM country_areas GROUP BY manager_country
), one_type AS MATERIALIZED (
    SELECT type_detail, list_mode(list_sort(list(ship_type))) AS ship_type FROM ship_types GROUP BY type_detail
), one_listing AS MATERIALIZED (
    FROM fleet_list WHERE lr_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lr_no
                               ORDER BY last_updated DESC, status, client_name, ship_name, contract_signed_date) = 1
), one_model AS MATERIALIZED (
    SELECT DISTINCT lr_no FROM model_list
)
SELECT *
FROM (WITH ship_register AS (FROM one_ship), case_summary AS (FROM one_case), country_areas AS (FROM one_area),
           ship_types AS (FROM one_type), fleet_list AS (FROM one_listing), model_list AS (FROM one_model)
      SELECT * FROM (${vessel_detail_corrected}))
