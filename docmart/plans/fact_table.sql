-- Fact columns, one row per array element.
SELECT _id, t.date, t.amount, t.transaction_code, t.symbol, t.price, t.total
FROM (SELECT _id, unnest(transactions) AS t FROM txn_buckets)
