-- Products graded by the value that those with larger sales bring.
WITH g AS (
  SELECT p.product_class_id, p.product_name, CAST(sum(CAST(p.retail_price * s.quantity AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS sales_value
  FROM sale_transaction s LEFT JOIN product p ON s.product_id = p.product_id GROUP BY ALL),
v AS (
  SELECT *, CAST(coalesce((SELECT sum(o.sales_value) FROM g o WHERE o.sales_value > 0
                           AND (g.sales_value IS NULL OR o.sales_value > g.sales_value)), 0) AS DECIMAL(38,2)) AS value_before,
         (SELECT coalesce(sum(sales_value), 0) FROM g WHERE sales_value > 0) AS total
  FROM g)
SELECT product_class_id, product_name, sales_value, value_before,
       CASE WHEN value_before * 5 < total * 4 THEN 'A' WHEN value_before * 20 < total * 19 THEN 'B' ELSE 'C' END AS grade
FROM v
