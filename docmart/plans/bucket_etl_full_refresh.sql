-- Row counts after the full refresh.
WITH f AS (SELECT _id FROM (SELECT _id, unnest(transactions) AS t FROM txn_buckets))
SELECT 'transactions_DIM' AS table_name, count(*) AS row_count FROM f
UNION ALL
SELECT 'transactions_FACT', count(*) FROM f
