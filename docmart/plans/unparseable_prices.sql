-- Elements whose non-null price or total is not a plain decimal.
WITH e AS (
  SELECT _id, unnest(transactions) AS t, generate_subscripts(transactions, 1) AS position FROM txn_buckets)
SELECT _id, CAST(position AS INTEGER) AS position, t.price AS price, t.total AS total
FROM e
WHERE (t.price IS NOT NULL AND NOT regexp_full_match(t.price, '-?[0-9]+(\.[0-9]+)?'))
   OR (t.total IS NOT NULL AND NOT regexp_full_match(t.total, '-?[0-9]+(\.[0-9]+)?'))
