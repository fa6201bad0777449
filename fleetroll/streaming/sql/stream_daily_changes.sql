SELECT changed_at::DATE AS change_day,
       count(*) FILTER (change_kind <> 'delete' AND status = 'Contract sent') AS offer_edits,
       count(*) FILTER (change_kind <> 'delete' AND status IS DISTINCT FROM 'Contract sent') AS enrolled_edits,
       count(*) FILTER (change_kind = 'delete') AS deletions,
       count(DISTINCT lr_no) AS vessels
FROM (${timely_changes})
GROUP BY change_day
