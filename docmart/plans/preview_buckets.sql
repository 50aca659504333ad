-- The five documents with the smallest ids.
SELECT * FROM txn_buckets ORDER BY _id LIMIT 5
