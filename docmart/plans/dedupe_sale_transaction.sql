-- One row per sale id (rows sharing an id are identical).
SELECT DISTINCT sale_id, product_id, quantity, sold_at FROM sale_transaction
