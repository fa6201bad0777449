WITH counts AS (
    SELECT (dob // 100)::INTEGER AS build_year, cob IS NOT DISTINCT FROM 'Japan' AS japan_built, class1,
           count(DISTINCT imo_no) AS vessels
    FROM ship_register
    WHERE class1 IS NOT NULL AND dob BETWEEN 100000 AND 999999
    GROUP BY ALL
), shares AS (
    SELECT *, vessels / sum(vessels) OVER (PARTITION BY build_year, japan_built) AS class_share
    FROM counts
)
SELECT *, (SELECT sum(if(earlier.class1 = s.class1, earlier.class_share, 0))
           FROM shares earlier
           WHERE earlier.build_year = s.build_year - 1 AND earlier.japan_built = s.japan_built) AS previous_share
FROM shares s
