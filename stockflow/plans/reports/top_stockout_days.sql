SELECT sku_id, date, stockout_units, lost_sales_value
FROM fact_inventory
WHERE is_stockout = 1
ORDER BY lost_sales_value DESC NULLS LAST, sku_id, date
LIMIT 3
