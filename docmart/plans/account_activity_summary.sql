-- Buckets, transactions and trade date range per account.
WITH d AS (
  SELECT account_id, transaction_count, coalesce(len(transactions), 0) AS n,
         list_min([t.date FOR t IN transactions]) AS lo, list_max([t.date FOR t IN transactions]) AS hi
  FROM txn_buckets)
SELECT account_id, count(*) AS buckets, CAST(sum(n) AS BIGINT) AS transactions,
       CAST(sum(transaction_count) AS BIGINT) AS stated_transactions, min(lo) AS first_trade, max(hi) AS last_trade
FROM d GROUP BY account_id
