SELECT sku_id, count(*) AS days, sum(units_sold) AS total_sold, avg(on_hand_units) AS mean_stock,
    total_sold * 365 / days / nullif(mean_stock, 0) AS annual_turns,
    annual_turns * (unit_price - unit_cost) / nullif(unit_cost, 0) AS margin_return
FROM fact_inventory JOIN dim_sku USING (sku_id)
WHERE units_sold IS NOT NULL AND on_hand_units IS NOT NULL
GROUP BY sku_id, unit_price, unit_cost
