WITH ${latest_rows}
SELECT sku_id, sku_name, category, on_hand_units, reorder_point, overstock_value,
    round(lost)::BIGINT AS total_lost_sales, is_stockout, is_overstock,
    if(is_stockout = 1, total_lost_sales, overstock_value)::DECIMAL(38, 2) AS impact_value
FROM latest_rows JOIN dim_sku USING (sku_id)
WHERE is_stockout = 1 OR is_overstock = 1
ORDER BY impact_value DESC NULLS LAST, sku_id
