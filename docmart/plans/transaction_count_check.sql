-- Documents whose stated count is null or differs from the array size.
SELECT _id, account_id, transaction_count, CAST(coalesce(len(transactions), 0) AS BIGINT) AS actual_count
FROM txn_buckets
WHERE transaction_count IS NULL OR transaction_count <> coalesce(len(transactions), 0)
