WITH tested AS (
    SELECT d.*, d AS whole_row,
           status IS NOT DISTINCT FROM 'Contract sent' AS offer,
           class1 IS NOT DISTINCT FROM 'LR' AS lr,
           cob IS NOT DISTINCT FROM 'Japan' AS japan
    FROM office_detail d
), ships AS (
    SELECT *,
           count(*) OVER (PARTITION BY whole_row) AS copies,
           bool_or(NOT offer) OVER (PARTITION BY manager_name) AS client,
           bool_and(offer AND NOT lr) OVER (PARTITION BY manager_name) AS prospect
    FROM tested
)
SELECT manager_name, manager_country, area,
       count(*) FILTER (ship_type = 'Bulk carrier') AS type_bulk_carrier,
       count(*) FILTER (ship_type = 'Container ship') AS type_container_ship,
       count(*) FILTER (ship_type = 'Ferry') AS type_ferry,
       count(*) FILTER (ship_type = 'Gas') AS type_gas,
       count(*) FILTER (ship_type = 'General cargo') AS type_general_cargo,
       count(*) FILTER (ship_type = 'Oil tanker') AS type_oil_tanker,
       count(*) FILTER (ship_type = 'OSV') AS type_osv,
       count(*) FILTER (ship_type = 'Other type') AS type_other_type,
       count(*) FILTER (ship_type = 'Passenger') AS type_passenger,
       count(*) FILTER (ship_type = 'Roro cargo') AS type_roro_cargo,
       count(*) FILTER (ship_type = 'Vehicle carrier') AS type_vehicle_carrier,
       count(*) FILTER (ship_type = ' Yacht') AS type_yacht,
       count(*) FILTER (class1 = 'AB') AS class_ab,
       count(*) FILTER (class1 = 'BV') AS class_bv,
       count(*) FILTER (class1 = 'CC') AS class_cc,
       count(*) FILTER (class1 = 'IR') AS class_ir,
       count(*) FILTER (class1 = 'KR') AS class_kr,
       count(*) FILTER (class1 = 'NK') AS class_nk,
       count(*) FILTER (class1 = 'OT') AS class_ot,
       count(*) FILTER (class1 = 'RI') AS class_ri,
       count(*) FILTER (class1 = 'VL') AS class_vl,
       count(*) FILTER (class1 = 'LR') AS class_lr,
       CASE WHEN count(ship_type) > 0
            THEN type_bulk_carrier + type_container_ship + type_ferry + type_gas + type_general_cargo
                 + type_oil_tanker + type_osv + type_other_type + type_passenger + type_roro_cargo
                 + type_vehicle_carrier + type_yacht END AS fleet_total,
       count(*) FILTER (NOT offer) AS csi,
       count(*) FILTER (offer) AS cse,
       least(class_lr, csi) AS csi_lr,
       class_lr - csi_lr AS not_csi_lr,
       trunc(coalesce(sum(enrol_fee * copies) FILTER (lr AND NOT offer), 0))::BIGINT AS enrol_lr_missing,
       if(not_csi_lr = 0, 0, round_even(enrol_lr_missing / not_csi_lr * 100, 0) / 100) AS cpe_lr_missing,
       if(bool_or(lr AND NOT offer), count(*) FILTER (japan), 0) AS jcob_ship_missing,
       if(csi > fleet_total, 'y', 'n') AS all_csi,
       if(class_lr > fleet_total, 'y', 'n') AS all_lr,
       count(*) FILTER (client AND lr AND offer) AS no_lr_ship,
       trunc(coalesce(sum(enrol_fee) FILTER (client AND lr AND offer), 0))::BIGINT AS enrol_lr_ship,
       if(no_lr_ship = 0, 0, round_even(enrol_lr_ship / no_lr_ship * 100, 0) / 100) AS cpe_lr_ship,
       count(*) FILTER (client AND lr AND offer AND japan) AS jcob_lr_ship,
       0::BIGINT AS no_lr_client,
       0::BIGINT AS enrol_lr_client,
       0::DOUBLE AS cpe_lr_client,
       count(*) FILTER (prospect AND japan) AS jcob_lr_client
FROM ships
WHERE manager_name IS NOT NULL AND manager_country IS NOT NULL AND area IS NOT NULL
GROUP BY manager_name, manager_country, area
HAVING count(ship_type) + count(class1) > 0
