-- Lines and units per UTC day and product, each sale id counted once, undated lines left out.
SELECT CAST(timezone('UTC', sold_at) AS DATE) AS sale_date, product_id,
       count(DISTINCT sale_id) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM sale_transaction)
WHERE sold_at IS NOT NULL
GROUP BY 1, 2
