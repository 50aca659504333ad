-- Trades outside their own bucket's dates, with the buckets of the account that hold them.
WITH b AS (SELECT * FROM txn_buckets WHERE account_id IS NOT NULL AND bucket_start_date <= bucket_end_date),
t AS (SELECT _id, account_id, bucket_start_date AS lo, bucket_end_date AS hi,
             unnest(transactions).date AS date, CAST(generate_subscripts(transactions, 1) AS INTEGER) AS position FROM b)
SELECT t._id, position, date, count(b._id) AS candidates,
       first(b._id ORDER BY bucket_start_date DESC, bucket_end_date, b._id) AS home_id
FROM t LEFT JOIN b ON t.account_id = b.account_id AND date BETWEEN bucket_start_date AND bucket_end_date
WHERE date < lo OR date > hi
GROUP BY t._id, position, date
