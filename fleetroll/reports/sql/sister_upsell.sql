WITH members AS (
    SELECT imo_no, glimo, min(dob) AS dob,
           EXISTS (FROM fleet_list WHERE lr_no = imo_no AND status IS DISTINCT FROM 'Contract sent') AS enrolled,
           EXISTS (FROM fleet_list WHERE lr_no = imo_no) AS has_offer
    FROM ship_register
    GROUP BY imo_no, glimo
)
SELECT ship.imo_no, ship.glimo, ship.dob, count(*) AS enrolled_sisters,
       first(sister.imo_no ORDER BY sister.dob DESC, sister.imo_no) FILTER (sister.dob <= ship.dob)
           AS preceding_sister,
       ship.has_offer
FROM members ship
JOIN members sister ON sister.glimo = ship.glimo AND sister.enrolled AND NOT ship.enrolled
GROUP BY ALL
