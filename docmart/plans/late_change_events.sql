-- Distinct change events that arrived more than an hour late.
SELECT DISTINCT change_id, document_key, operation_type, cluster_time, received_at,
       epoch_us(received_at) - epoch_us(cluster_time) AS lateness_us
FROM bucket_changes
WHERE epoch_us(received_at) - epoch_us(cluster_time) > 3600000000
