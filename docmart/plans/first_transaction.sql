-- The first stored element of each array and its field names.
SELECT _id, transactions[1] AS first_transaction,
       CASE WHEN transactions[1] IS NOT NULL
            THEN ['date', 'amount', 'transaction_code', 'symbol', 'price', 'total'] END AS field_names
FROM txn_buckets
