-- Trades and buy/sell amounts per UTC day and symbol.
WITH e AS (SELECT unnest(transactions) AS t FROM txn_buckets),
f AS (SELECT t.date AS date, t.symbol AS symbol, t.amount AS amount,
             lower(trim(t.transaction_code, ' ')) AS code FROM e WHERE t.date IS NOT NULL)
SELECT CAST(timezone('UTC', date) AS DATE) AS trade_date, symbol, count(*) AS trades,
       CAST(coalesce(sum(CASE WHEN code = 'buy' THEN amount END), 0) AS BIGINT) AS buy_amount,
       CAST(coalesce(sum(CASE WHEN code = 'sell' THEN amount END), 0) AS BIGINT) AS sell_amount
FROM f GROUP BY 1, 2
