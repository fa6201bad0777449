SELECT r.manager_name, r.manager_country, a.area, f.client_name, f.ship_name, t.ship_type, r.type_detail,
       r.imo_no, r.class1, r.class2, r.gb_owner, r.gbo_country, r.lbp, r.gt, r.dwt, r.ship_status, r.dob,
       r.cob, r.ship_builder, r.yard_no, r.built_to_lr_class, c.note_flag, c.eco_flag, r.ssd, r.glimo,
       f.contract_signed_date, f.status, 'N' AS transfer, 'Y' AS enrolled_sister, s.sister_role,
       coalesce(nullif(f.status, ''), s.sister_role) AS enrol_type,
       coalesce(by_enrolment.fee, by_type.fee, 0) AS enrol_fee
FROM fleet_list f
JOIN ship_register r ON r.imo_no = f.lr_no
JOIN case_summary c ON c.imo_no = r.imo_no
JOIN ship_types t ON t.type_detail IS NOT DISTINCT FROM r.type_detail
JOIN ship_register placed ON placed.imo_no = r.imo_no
JOIN country_areas a ON a.manager_country IS NOT DISTINCT FROM placed.manager_country
LEFT JOIN model_list m ON m.lr_no = r.imo_no
LEFT JOIN (${register_roles}) s ON s.imo_no = r.imo_no AND s.glimo IS NOT NULL
LEFT JOIN fee_tariff by_enrolment ON by_enrolment.fee_label = coalesce(nullif(f.status, ''), s.sister_role)
LEFT JOIN fee_tariff by_type ON by_type.fee_label = t.ship_type
