-- The collection after applying each key's last effective change event.
WITH ev AS (SELECT DISTINCT * FROM bucket_changes),
eff AS (
  SELECT * FROM ev
  WHERE (operation_type IN ('insert', 'replace', 'update') AND full_document IS NOT NULL) OR operation_type = 'delete'),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY document_key ORDER BY cluster_time DESC, change_id DESC) AS rn FROM eff)
  WHERE rn = 1)
SELECT _id, account_id, transaction_count, bucket_start_date, bucket_end_date, transactions
FROM txn_buckets WHERE _id NOT IN (SELECT document_key FROM last)
UNION ALL
SELECT document_key, full_document.account_id, full_document.transaction_count,
       full_document.bucket_start_date, full_document.bucket_end_date, full_document.transactions
FROM last WHERE operation_type <> 'delete'
