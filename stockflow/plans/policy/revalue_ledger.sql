WITH ${delivered_skus}
SELECT sku_id, date,
    (${exact_cents: stockout_units * (unit_price - cost)})::DECIMAL(38, 2) AS lost_sales_value,
    (${exact_cents: on_hand_units * cost})::DECIMAL(38, 2) AS on_hand_value,
    (${exact_cents: overstock_units * cost})::DECIMAL(38, 2) AS overstock_value
FROM fact_inventory
LEFT JOIN (SELECT *, unit_cost::DECIMAL(20, 2) AS cost FROM first_sku_lines) USING (sku_id)
