-- Parent fields of every document and its array size.
SELECT _id, account_id, transaction_count, bucket_start_date, bucket_end_date,
       CAST(len(transactions) AS BIGINT) AS n_transactions
FROM txn_buckets
