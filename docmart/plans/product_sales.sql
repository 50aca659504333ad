-- Sales value per class id and exact product name.
SELECT p.product_class_id, p.product_name,
       CAST(sum(CAST(p.retail_price * s.quantity AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS sales_value
FROM sale_transaction s LEFT JOIN product p ON s.product_id = p.product_id
GROUP BY p.product_class_id, p.product_name
