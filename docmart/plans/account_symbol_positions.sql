-- Units bought, sold and net per account and symbol.
WITH e AS (SELECT account_id, unnest(transactions) AS t FROM txn_buckets),
f AS (SELECT account_id, t.symbol AS symbol, t.amount AS amount, lower(trim(t.transaction_code, ' ')) AS code FROM e)
SELECT account_id, symbol,
       CAST(coalesce(sum(CASE WHEN code = 'buy' THEN amount END), 0) AS BIGINT) AS bought,
       CAST(coalesce(sum(CASE WHEN code = 'sell' THEN amount END), 0) AS BIGINT) AS sold,
       CAST(coalesce(sum(CASE WHEN code = 'buy' THEN amount END), 0)
            - coalesce(sum(CASE WHEN code = 'sell' THEN amount END), 0) AS BIGINT) AS net
FROM f GROUP BY account_id, symbol
