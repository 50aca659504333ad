-- One row per column of the bucket collection with its Spark type, position and the counts.
WITH cols(column_name, column_type, column_position) AS (
  VALUES ('_id', 'string', 1), ('account_id', 'bigint', 2), ('transaction_count', 'bigint', 3),
         ('bucket_start_date', 'timestamp', 4), ('bucket_end_date', 'timestamp', 5),
         ('transactions', 'array<struct<date:timestamp,amount:bigint,transaction_code:string,symbol:string,price:string,total:string>>', 6))
SELECT column_name, column_type, CAST(column_position AS INTEGER) AS column_position,
       (SELECT count(*) FROM txn_buckets) AS row_count, CAST(6 AS INTEGER) AS column_count
FROM cols
