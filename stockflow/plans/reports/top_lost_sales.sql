-- The five SKUs with the largest lost sales. Runs unchanged on Spark and on DuckDB.
WITH losses AS (
    SELECT sku_id, sum(lost_sales_value) AS margin_lost FROM fact_inventory GROUP BY sku_id
)
SELECT sku_id, CAST(round(margin_lost) AS BIGINT) AS lost
FROM losses
ORDER BY lost DESC NULLS LAST, sku_id
LIMIT 5
