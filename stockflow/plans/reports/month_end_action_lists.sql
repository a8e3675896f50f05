WITH listed AS (
    SELECT date_trunc('month', date)::DATE AS month, sku_id,
        if(is_stockout = 1, 'stockout', 'overstock') AS direction,
        if(
            is_stockout = 1,
            round(sum(lost_sales_value) OVER (PARTITION BY sku_id ORDER BY date))::BIGINT,
            overstock_value
        )::DECIMAL(38, 2) AS impact_value
    FROM fact_inventory SEMI JOIN dim_sku USING (sku_id)
    QUALIFY date = max(date) OVER (PARTITION BY sku_id, month)
        AND (is_stockout = 1 OR is_overstock = 1)
)
SELECT *,
    row_number() OVER (PARTITION BY month ORDER BY impact_value DESC NULLS LAST, sku_id)
        AS list_rank,
    EXISTS (
        SELECT 1 FROM listed AS earlier
        WHERE earlier.sku_id = listed.sku_id AND earlier.month = listed.month - INTERVAL 1 MONTH
    ) AS listed_before
FROM listed
