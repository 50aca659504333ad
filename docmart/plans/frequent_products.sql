-- Product ids holding at least one percent of all sale lines, with exact line counts.
SELECT product_id, count(*) AS approx_lines
FROM sale_transaction WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM sale_transaction)
