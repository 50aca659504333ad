-- Top two products by sales value per class name, ties kept.
WITH line AS (
  SELECT p.product_class_id, p.product_name,
         CAST(p.retail_price * s.quantity AS DECIMAL(38,2)) AS total
  FROM sale_transaction s LEFT JOIN product p ON s.product_id = p.product_id),
sales_value AS (
  SELECT product_class_id, product_name, CAST(sum(total) AS DECIMAL(38,2)) AS sales_value
  FROM line GROUP BY product_class_id, product_name),
ranked AS (
  SELECT c.product_class_name, v.product_name, v.sales_value,
         CAST(rank() OVER (PARTITION BY c.product_class_name ORDER BY v.sales_value DESC NULLS LAST) AS INTEGER) AS rank
  FROM sales_value v LEFT JOIN product_class c ON v.product_class_id = c.product_class_id)
SELECT product_class_name, rank, product_name, sales_value
FROM ranked WHERE rank <= 2
ORDER BY product_class_name ASC NULLS FIRST, sales_value DESC NULLS LAST
