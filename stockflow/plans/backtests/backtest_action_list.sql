WITH RECURSIVE ${backtested_ledger}
SELECT sku_id, if(is_stockout = 1, 'stockout', 'overstock') AS direction,
    if(
        is_stockout = 1,
        round(sum(lost_sales_value) OVER (PARTITION BY sku_id))::BIGINT,
        overstock_value
    )::DECIMAL(38, 2) AS impact_value
FROM backtested_ledger
QUALIFY date = max(date) OVER (PARTITION BY sku_id) AND is_stockout + is_overstock > 0
ORDER BY impact_value DESC NULLS LAST, sku_id
