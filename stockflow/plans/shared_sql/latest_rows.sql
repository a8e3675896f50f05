latest_rows AS (
    SELECT *, sum(lost_sales_value) OVER (PARTITION BY sku_id) AS lost
    FROM fact_inventory
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) = 1
)
