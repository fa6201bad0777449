SELECT DISTINCT *
FROM fleet_changes
WHERE received_at <= changed_at + INTERVAL 168 HOUR
