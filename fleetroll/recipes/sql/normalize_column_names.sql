PIVOT (SELECT area, ship_type FROM office_detail WHERE area IS NOT NULL AND ship_type IS NOT NULL)
ON ship_type IN ('Bulk carrier' AS bulk_carrier, 'Container ship' AS container_ship, 'Ferry' AS ferry,
                 'Gas' AS gas, 'General cargo' AS general_cargo, 'Oil tanker' AS oil_tanker, 'OSV' AS osv,
                 'Other type' AS other_type, 'Passenger' AS passenger, 'Roro cargo' AS roro_cargo,
                 'Vehicle carrier' AS vehicle_carrier, ' Yacht' AS yacht)
USING count(*)
