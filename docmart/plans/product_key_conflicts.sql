-- Product ids held by more than one row.
SELECT product_id, count(*) AS copies,
       count(DISTINCT (product_id, product_name, retail_price, product_class_id)) AS distinct_rows,
       count(DISTINCT retail_price) AS distinct_prices
FROM product GROUP BY product_id HAVING count(*) >= 2
