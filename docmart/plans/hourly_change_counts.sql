-- Distinct change events per UTC clock hour of cluster_time and operation type.
SELECT time_bucket(INTERVAL 1 HOUR, cluster_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, cluster_time) + INTERVAL 1 HOUR AS window_end,
       operation_type, count(DISTINCT change_id) AS events
FROM bucket_changes GROUP BY 1, 2, 3
