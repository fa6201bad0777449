SELECT lr_no AS imo_no FROM model_list
UNION ALL
SELECT imo_no FROM case_summary
