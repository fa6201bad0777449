SELECT lr_no, change_id, status, client_name, changed_at,
       if(status = 'Contract sent', 'cse', 'csi') AS contract_state
FROM (${newest_changes})
WHERE change_kind <> 'delete'
