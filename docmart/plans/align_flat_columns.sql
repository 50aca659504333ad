-- Flat rows in the fixed column list, plus a null currency.
SELECT _id, account_id, transaction_count, bucket_start_date, bucket_end_date,
       t.date, t.amount, t.transaction_code, t.symbol, t.price, t.total, CAST(NULL AS VARCHAR) AS currency
FROM (SELECT *, unnest(transactions) AS t FROM txn_buckets)
