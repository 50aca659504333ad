-- Sale lines with a null or unknown product id, per product id.
SELECT s.product_id, count(*) AS lines, CAST(sum(s.quantity) AS BIGINT) AS units,
       min(s.sold_at) AS first_sold, max(s.sold_at) AS last_sold
FROM sale_transaction s
WHERE s.product_id IS NULL OR s.product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
GROUP BY s.product_id
