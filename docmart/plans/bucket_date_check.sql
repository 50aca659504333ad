-- Elements with a missing or out-of-bucket date, or a bucket with bad bounds.
WITH e AS (
  SELECT _id, bucket_start_date AS s, bucket_end_date AS e,
         unnest(transactions) AS t, generate_subscripts(transactions, 1) AS position
  FROM txn_buckets),
r AS (
  SELECT _id, CAST(position AS INTEGER) AS position, t.date AS date, s AS bucket_start_date, e AS bucket_end_date,
         CASE WHEN s IS NULL OR e IS NULL THEN 'no_bounds'
              WHEN e < s THEN 'reversed'
              WHEN t.date IS NULL THEN 'no_date'
              WHEN t.date < s OR t.date > e THEN 'outside' END AS reason
  FROM e)
SELECT * FROM r WHERE reason IS NOT NULL
