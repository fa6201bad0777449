WITH prospects AS (
    SELECT area, manager_name, count(*) AS ship_rows, coalesce(sum(enrol_fee), 0)::BIGINT AS open_fee,
           count(*) FILTER (cob = 'Japan') AS japan_built_rows
    FROM office_detail
    WHERE area IS NOT NULL
      AND manager_name IN (SELECT manager_name FROM (${manager_cohorts}) WHERE cohort = 'prospect')
    GROUP BY area, manager_name
)
SELECT area,
       (row_number() OVER (PARTITION BY area ORDER BY open_fee DESC, ship_rows DESC, manager_name))::INTEGER
           AS area_rank,
       * EXCLUDE (area)
FROM prospects
QUALIFY area_rank <= 10
