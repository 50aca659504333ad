-- Every sale line with its product rows and price x quantity.
SELECT s.sale_id, s.product_id, s.quantity, s.sold_at,
       p.product_name, p.retail_price, p.product_class_id,
       CAST(p.retail_price * s.quantity AS DECIMAL(38,2)) AS total
FROM sale_transaction s LEFT JOIN product p ON s.product_id = p.product_id
