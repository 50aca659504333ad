-- Each account's two most traded symbols, ties kept.
WITH e AS (SELECT account_id, unnest(transactions) AS t FROM txn_buckets),
g AS (SELECT account_id, t.symbol AS symbol, CAST(sum(t.amount) AS BIGINT) AS traded
      FROM e WHERE account_id IS NOT NULL AND t.symbol IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY account_id ORDER BY traded DESC NULLS LAST) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE rank <= 2
