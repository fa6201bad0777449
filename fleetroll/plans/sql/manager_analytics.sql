SELECT technical_manager, tech_manager_domicile, lr_region,
       array_to_string([e.key || '=' || e.value
                        FOR e IN list_sort(map_entries(histogram(ship_type_profile_main)))], '|') AS ship_type_counts,
       array_to_string([e.key || '=' || e.value
                        FOR e IN list_sort(map_entries(histogram(classgroup)))], '|') AS class_counts,
       nullif(count(ship_type_profile_main), 0) AS fleet_total,
       nullif(count(classgroup), 0) AS total_class_ship_count,
       nullif(count(classgroup), 0) AS whole_fleet_no_of_ships,
       coalesce(sum(fee), 0) AS whole_fleet_total_enrol_fee,
       avg(fee) AS whole_fleet_cpe
FROM (${stripped_sheet})
WHERE technical_manager IS NOT NULL AND tech_manager_domicile IS NOT NULL AND lr_region IS NOT NULL
GROUP BY technical_manager, tech_manager_domicile, lr_region
HAVING count(ship_type_profile_main) + count(classgroup) > 0
