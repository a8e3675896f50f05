WITH ${first_demand_lines}
SELECT sku_id, date, demand_units
FROM first_demand_lines SEMI JOIN raw_skus USING (sku_id)
WHERE sku_id <> ''
