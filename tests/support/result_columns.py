"""Output schemas that users rely on, for queries with no SQL definition to compare against."""

RESULT_COLUMNS = {
    "approx_market_size": "is_total boolean, manager_country string, register_rows bigint, vessels bigint, managers "
    "bigint, sister_groups bigint",
    "approx_tonnage_quantiles": "type_detail string, ship_rows bigint, min_gt bigint, max_gt bigint, gt_p10 bigint, "
    "gt_p50 bigint, gt_p90 bigint, gt_p99 bigint",
    "area_csv_load": "manager_country string, area string, records bigint, files bigint, last_landed_at timestamp_ntz",
    "client_manager_match": "client_name string, manager_name string, similarity double",
    "comparable_vessels": "imo_no bigint, neighbour_rank int, comparable_imo_no bigint, distance double",
    "enrolment_propensity": "imo_no bigint, enrolled boolean, held_out boolean, score double",
    "fleet_csv_load": "file_id bigint, imo_no bigint, ship_name string, client_name string, status string, "
    "contract_signed_date string, remarks string",
    "landed_file_audit": "file_id bigint, feed string, size_bytes bigint, verdict string, data_rows bigint, copy_of "
    "bigint",
    "lbp_imputation": "imo_no bigint, known_lbp double, held_out boolean, predicted_lbp double, filled_lbp double",
    "list_export": "list_name string, item_id string, field_name string, field_value string",
    "list_export_changes": "site_id bigint, list_name string, export_id bigint, item_id string, previous_export_id "
    "bigint, change_kind string, changed_fields string",
    "list_field_catalog": "list_name string, field_name string, raw_spellings bigint, items_with_field bigint, "
    "items_filled bigint, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz",
    "list_item_upsert": "site_id bigint, list_name string, item_id string, page_id bigint, export_id bigint, "
    "fetched_at timestamp_ntz, first_fetched_at timestamp_ntz, status string, client_name string,"
    " last_updated string",
    "list_page_audit": "site_id bigint, list_name string, export_id bigint, landed_pages bigint, usable_pages bigint,"
    " error_pages bigint, malformed_pages bigint, item_count bigint, distinct_items bigint, "
    "reached_end boolean",
    "lists_to_detail": "manager_name string, manager_country string, area string, client_name string, ship_name "
    "string, ship_type string, type_detail string, imo_no bigint, class1 string, class2 string, "
    "gb_owner string, gbo_country string, lbp double, gt bigint, dwt bigint, ship_status string, "
    "dob bigint, cob string, ship_builder string, yard_no string, built_to_lr_class string, "
    "note_flag string, eco_flag string, ssd string, glimo bigint, contract_signed_date string, "
    "status string, transfer string, enrolled_sister string, sister_role string, enrol_type "
    "string, enrol_fee bigint",
    "manager_name_clusters": "manager_name string, name_rows bigint, canonical_name string, cluster_names bigint, "
    "cluster_rows bigint",
    "manager_owner_groups": "manager_name string, group_name string, group_managers bigint, group_vessels bigint",
    "manager_segments": "manager_name string, log_size double, lr_share double, csi_share double, japan_share double,"
    " segment int, centre_distance double",
    "open_fee_bridge": "manager_name string, manager_country string, area string, opening_fee bigint, new_fee bigint,"
    " moved_in_fee bigint, repriced_fee bigint, won_fee bigint, lost_fee bigint, moved_out_fee "
    "bigint, closing_fee bigint",
    "page_chain_walk": "export_id bigint, page_id bigint, page_no int, chain_state string",
    "referral_distance": "manager_name string, hops int, nearest_client string",
    "register_refresh": "imo_no bigint, ship_name string, manager_name string, manager_country string, type_detail "
    "string, class1 string, class2 string, gb_owner string, gbo_country string, lbp double, gt "
    "bigint, dwt bigint, ship_status string, dob bigint, cob string, ship_builder string, yard_no"
    " string, built_to_lr_class string, ssd string, glimo bigint, outcome string, source_file_id "
    "bigint",
    "register_workbook_load": "file_id bigint, row_no int, imo_no bigint, ship_name string, manager_name string, "
    "manager_country string, type_detail string, class1 string, class2 string, gb_owner "
    "string, gbo_country string, lbp double, gt bigint, dwt bigint, ship_status string, dob"
    " bigint, cob string, ship_builder string, yard_no string, built_to_lr_class string, "
    "ssd string, glimo bigint",
    "sheet_fee_estimate": "row_id bigint, known_fee double, held_out boolean, predicted_fee double, filled_fee double",
    "sheet_import": "technical_manager string, tech_manager_domicile string, lr_region string, ship_type_profile_main"
    " string, classgroup string, approx_enrol_fee string, imo_no string, ship_name string, gt string,"
    " lbp string, remarks string, spare string",
    "ship_name_mismatches": "lr_no bigint, listed_name string, register_name string, edit_distance int",
    "ship_type_classifier": "imo_no bigint, known_type string, held_out boolean, predicted_type string, confidence "
    "double",
    "sister_group_inference": "imo_no bigint, known_glimo bigint, held_out boolean, suggested_glimo bigint, "
    "confidence double",
    "stream_list_items": "export_id bigint, list_name string, item_id string, imo_no bigint, ship_name string, status"
    " string",
    "summary_by_company": "company_name string, manager_country string, area string, spellings bigint, "
    "type_bulk_carrier bigint, type_container_ship bigint, type_ferry bigint, type_gas bigint, "
    "type_general_cargo bigint, type_oil_tanker bigint, type_osv bigint, type_other_type "
    "bigint, type_passenger bigint, type_roro_cargo bigint, type_vehicle_carrier bigint, "
    "type_yacht bigint, class_ab bigint, class_bv bigint, class_cc bigint, class_ir bigint, "
    "class_kr bigint, class_nk bigint, class_ot bigint, class_ri bigint, class_vl bigint, "
    "class_lr bigint, fleet_total bigint, csi bigint, cse bigint, csi_lr bigint, not_csi_lr "
    "bigint, enrol_lr_missing bigint, cpe_lr_missing double, jcob_ship_missing bigint, all_csi "
    "string, all_lr string, no_lr_ship bigint, enrol_lr_ship bigint, cpe_lr_ship double, "
    "jcob_lr_ship bigint, no_lr_client bigint, enrol_lr_client bigint, cpe_lr_client double, "
    "jcob_lr_client bigint",
    "workbooks_to_analytics": "technical_manager string, tech_manager_domicile string, lr_region string, "
    "ship_type_counts string, class_counts string, fleet_total bigint, "
    "total_class_ship_count bigint, whole_fleet_no_of_ships bigint, "
    "whole_fleet_total_enrol_fee double, whole_fleet_cpe double",
}
