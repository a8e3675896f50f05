SELECT sku_id, date, overstock_units, overstock_value
FROM fact_inventory
WHERE is_overstock = 1
ORDER BY overstock_value DESC NULLS LAST, sku_id, date
LIMIT 3
