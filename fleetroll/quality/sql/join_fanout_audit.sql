SELECT imo_no,
       (SELECT count(*) FROM fleet_list WHERE lr_no = d.imo_no) AS fleet_rows,
       (SELECT count(*)
        FROM ship_register r JOIN ship_types t ON t.type_detail IS NOT DISTINCT FROM r.type_detail
        WHERE r.imo_no = d.imo_no) AS typed_rows,
       (SELECT count(*) FROM case_summary c WHERE c.imo_no = d.imo_no) AS case_rows,
       (SELECT count(*)
        FROM ship_register r JOIN country_areas a ON a.manager_country IS NOT DISTINCT FROM r.manager_country
        WHERE r.imo_no = d.imo_no) AS area_rows,
       (SELECT count(*) FROM model_list WHERE lr_no = d.imo_no) AS model_rows,
       (SELECT count(glimo) FROM ship_register r WHERE r.imo_no = d.imo_no) AS role_rows,
       detail_rows
FROM (SELECT imo_no, count(*) AS detail_rows FROM (${vessel_detail}) GROUP BY imo_no) d
WHERE detail_rows > 1
