PIVOT (SELECT manager_name, manager_country, area, class1 FROM (${keyed_detail}) WHERE class1 IS NOT NULL)
ON class1 IN ('AB' AS ab, 'BV' AS bv, 'CC' AS cc, 'IR' AS ir, 'KR' AS kr,
              'NK' AS nk, 'OT' AS ot, 'RI' AS ri, 'VL' AS vl, 'LR' AS lr)
USING count(*)
