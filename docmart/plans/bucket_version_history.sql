-- Document versions with validity intervals: each opening event until the next opening event or delete.
WITH ev AS (SELECT DISTINCT * FROM bucket_changes),
eff AS (
  SELECT * FROM ev
  WHERE (operation_type IN ('insert', 'replace', 'update') AND full_document IS NOT NULL) OR operation_type = 'delete'),
nxt AS (
  SELECT *, lead(cluster_time) OVER (PARTITION BY document_key ORDER BY cluster_time, change_id) AS valid_to FROM eff)
SELECT document_key, change_id, cluster_time AS valid_from, valid_to, valid_to IS NULL AS is_current,
       full_document.account_id AS account_id, full_document.transaction_count AS transaction_count
FROM nxt WHERE operation_type <> 'delete'
