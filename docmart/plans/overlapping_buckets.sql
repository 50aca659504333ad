-- Buckets and how many others of their account share an instant with them.
WITH b AS (SELECT * FROM txn_buckets WHERE account_id IS NOT NULL AND bucket_start_date <= bucket_end_date)
SELECT a._id, a.account_id, count(*) AS overlaps
FROM b a JOIN b o ON a.account_id = o.account_id AND a._id <> o._id
  AND a.bucket_start_date <= o.bucket_end_date AND o.bucket_start_date <= a.bucket_end_date
GROUP BY a._id, a.account_id
