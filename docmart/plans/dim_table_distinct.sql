-- One dimension row per document with at least one element.
SELECT DISTINCT _id, account_id, transaction_count, bucket_start_date, bucket_end_date
FROM (SELECT *, unnest(transactions) AS t FROM txn_buckets)
