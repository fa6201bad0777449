WITH votes AS (
    SELECT *,
           count(ship_name) OVER (PARTITION BY imo_no, ship_name) AS name_votes,
           count(manager_name) OVER (PARTITION BY imo_no, manager_name) AS manager_votes,
           count(manager_country) OVER (PARTITION BY imo_no, manager_country) AS country_votes,
           count(type_detail) OVER (PARTITION BY imo_no, type_detail) AS type_votes,
           count(gb_owner) OVER (PARTITION BY imo_no, gb_owner) AS owner_votes,
           count(gt) OVER (PARTITION BY imo_no, gt) AS gt_votes,
           count(dob) OVER (PARTITION BY imo_no, dob) AS dob_votes,
           count(cob) OVER (PARTITION BY imo_no, cob) AS cob_votes,
           count(glimo) OVER (PARTITION BY imo_no, glimo) AS glimo_votes
    FROM ship_register
)
SELECT imo_no, count(*) AS source_rows,
       first(ship_name ORDER BY name_votes DESC, ship_name) AS ship_name,
       first(manager_name ORDER BY manager_votes DESC, manager_name) AS manager_name,
       first(manager_country ORDER BY country_votes DESC, manager_country) AS manager_country,
       first(type_detail ORDER BY type_votes DESC, type_detail) AS type_detail,
       first(gb_owner ORDER BY owner_votes DESC, gb_owner) AS gb_owner,
       first(gt ORDER BY gt_votes DESC, gt) AS gt,
       first(dob ORDER BY dob_votes DESC, dob) AS dob,
       first(cob ORDER BY cob_votes DESC, cob) AS cob,
       first(glimo ORDER BY glimo_votes DESC, glimo) AS glimo,
       string_agg(DISTINCT class1, '|' ORDER BY class1) AS classes
FROM votes
GROUP BY imo_no
