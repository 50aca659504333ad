-- Every product name ranked within its class name, gaps after ties.
WITH v AS (
  SELECT p.product_class_id, p.product_name,
         CAST(sum(CAST(p.retail_price * s.quantity AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS sales_value
  FROM sale_transaction s LEFT JOIN product p ON s.product_id = p.product_id
  GROUP BY p.product_class_id, p.product_name)
SELECT c.product_class_name, v.product_name, v.sales_value,
       CAST(rank() OVER (PARTITION BY c.product_class_name ORDER BY v.sales_value DESC NULLS LAST) AS INTEGER) AS rank
FROM v LEFT JOIN product_class c ON v.product_class_id = c.product_class_id
