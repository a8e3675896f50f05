SELECT * FROM fact_inventory WHERE 1 IN (is_stockout, is_overstock)
