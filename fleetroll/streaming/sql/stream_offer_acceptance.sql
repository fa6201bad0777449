WITH edits AS (
    FROM (${timely_changes}) WHERE lr_no IS NOT NULL AND change_kind <> 'delete'
)
SELECT offer.change_id AS offer_id, offer.lr_no, offer.changed_at AS sent_at,
       answer.change_id AS accepted_id, answer.changed_at AS accepted_at
FROM edits offer
LEFT JOIN edits answer
       ON answer.lr_no = offer.lr_no AND answer.status IS DISTINCT FROM 'Contract sent'
      AND answer.changed_at > offer.changed_at AND answer.changed_at <= offer.changed_at + INTERVAL 2160 HOUR
WHERE offer.status = 'Contract sent'
QUALIFY row_number() OVER (PARTITION BY offer.change_id ORDER BY answer.changed_at, answer.change_id) = 1
