-- Dimension rows with account id as text.
SELECT _id, CAST(account_id AS VARCHAR) AS account_id, transaction_count, bucket_start_date, bucket_end_date
FROM (SELECT *, unnest(transactions) AS t FROM txn_buckets)
