WITH lookup_keys(lookup_name, lookup_key) AS (
    SELECT 'country_areas', manager_country FROM country_areas
    UNION ALL
    SELECT 'ship_types', type_detail FROM ship_types
), uses(lookup_name, unmapped_value, register_rows, vessels) AS (
    SELECT 'country_areas', manager_country, count(*), count(DISTINCT imo_no) FROM ship_register GROUP BY 2
    UNION ALL
    SELECT 'ship_types', type_detail, count(*), count(DISTINCT imo_no) FROM ship_register GROUP BY 2
)
SELECT *, (SELECT min(lookup_key) FROM lookup_keys k
           WHERE k.lookup_name = u.lookup_name
             AND replace(lower(lookup_key), ' ', '') = replace(lower(unmapped_value), ' ', '')) AS suggested_key
FROM uses u
WHERE NOT EXISTS (FROM lookup_keys k
                  WHERE k.lookup_name = u.lookup_name AND lookup_key IS NOT DISTINCT FROM unmapped_value)
