WITH booked AS (
    SELECT * EXCLUDE (overstock_units), unit_cost::DECIMAL(20, 2) AS cost,
        sum(greatest(demand_units, 0))
            OVER (PARTITION BY sku_id ORDER BY date RANGE INTERVAL 27 DAY PRECEDING) AS recent,
        greatest(0.1, recent / least(28, date - min(date) OVER (PARTITION BY sku_id) + 1)) AS rate,
        on_hand_units - (lead_time_days::BIGINT + 28) * rate AS surplus,
        if(surplus < 0, 0, surplus) AS excess
    FROM fact_inventory JOIN dim_sku USING (sku_id)
)
SELECT sku_id, date, demand_units, units_sold, stockout_units, on_hand_units, in_transit_units,
    order_placed_units, received_units,
    (${near_cents: excess})::DECIMAL(12, 2) AS overstock_units,
    (${near_tenths: on_hand_units / rate})::DECIMAL(12, 1) AS days_of_cover,
    reorder_point, order_up_to_level, safety_stock,
    (stockout_units > 0)::SMALLINT AS is_stockout,
    (excess > 1e-7)::SMALLINT AS is_overstock,
    (${exact_cents: stockout_units * (unit_price - cost)})::DECIMAL(14, 2) AS lost_sales_value,
    (${exact_cents: on_hand_units * cost})::DECIMAL(14, 2) AS on_hand_value,
    (${exact_cents: overstock_units * cost})::DECIMAL(14, 2) AS overstock_value
FROM booked
