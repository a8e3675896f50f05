SELECT sku_id, as_of, last_sale_date, idle_days, on_hand_units,
    (${exact_cents: on_hand_units::DECIMAL(20, 2) * unit_cost})::DECIMAL(38, 2) AS stock_value
FROM (
    SELECT sku_id, max(date) AS as_of, max(date) FILTER (units_sold > 0) AS last_sale_date,
        (as_of - coalesce(last_sale_date, min(date)))::INTEGER AS idle_days,
        arg_max(on_hand_units, date) FILTER (on_hand_units IS NOT NULL) AS on_hand_units
    FROM fact_inventory
    GROUP BY sku_id
)
JOIN dim_sku USING (sku_id)
WHERE idle_days >= 90 AND on_hand_units > 0
