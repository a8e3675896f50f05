SELECT sku_id, reorder_point, order_up_to_level, min(date) AS valid_from, max(date) AS valid_to,
    100 * sum(units_sold) / nullif(sum(demand_units), 0) AS service_level_pct,
    count(*) FILTER (is_stockout = 1) AS stockout_days, avg(on_hand_units) AS mean_stock
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY sku_id ORDER BY date)
        - row_number() OVER (PARTITION BY sku_id, reorder_point, order_up_to_level ORDER BY date)
        AS stretch
    FROM fact_inventory
    WHERE reorder_point IS NOT NULL AND order_up_to_level IS NOT NULL
)
GROUP BY sku_id, reorder_point, order_up_to_level, stretch
