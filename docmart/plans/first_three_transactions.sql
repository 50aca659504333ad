-- The first three elements of each array.
SELECT _id, transactions[1:3] AS first_transactions FROM txn_buckets
