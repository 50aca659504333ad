-- Rows and distinct ids of the staged dimension and fact tables.
WITH f AS (SELECT _id FROM (SELECT _id, unnest(transactions) AS t FROM txn_buckets))
SELECT 'table_DIM' AS table_name, count(*) AS row_count, count(DISTINCT _id) AS distinct_ids FROM f
UNION ALL
SELECT 'table_FACT', count(*), count(DISTINCT _id) FROM f
