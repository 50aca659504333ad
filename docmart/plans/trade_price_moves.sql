-- Each trade with the latest earlier price of its symbol (the highest one of that instant).
WITH t AS (SELECT _id, unnest(transactions) AS x, generate_subscripts(transactions, 1) AS position FROM txn_buckets),
p AS (SELECT _id, position, x.symbol AS symbol, x.date AS date, TRY_CAST(x.price AS DOUBLE) AS price FROM t
      WHERE x.symbol IS NOT NULL AND x.date IS NOT NULL AND regexp_full_match(x.price, '[0-9]+(\.[0-9]+)?')),
latest AS (SELECT symbol, date, lag(date) OVER w AS previous_date, lag(max(price)) OVER w AS previous_price
           FROM p GROUP BY symbol, date WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT _id, position, price, previous_date, previous_price, CASE WHEN previous_price <> 0 THEN price / previous_price END AS ratio
FROM p JOIN latest USING (symbol, date)
