${policy: day <= 120},
runs AS MATERIALIZED (
    SELECT sku_id, 0 AS scenario, day, date, demand_units, serialised, lead_time_days AS delay,
        reorder_point AS point, order_up_to_level AS top,
        greatest(0.1, avg(demand_units) OVER (PARTITION BY sku_id ORDER BY day ROWS 27 PRECEDING))
            AS rate
    FROM policy JOIN series USING (sku_id)
    WHERE lead_time_days >= 1
),
${full_opening},
${replayed},
backtested_ledger AS (
    SELECT ${movements},
        (${near_cents: excess})::DECIMAL(12, 2) AS overstock_units,
        (${near_tenths: stock / rate})::DECIMAL(12, 1) AS days_of_cover,
        (${near_cents: point})::DECIMAL(12, 2) AS reorder_point,
        (${near_cents: top})::DECIMAL(12, 2) AS order_up_to_level,
        (${near_cents: safety_stock})::DECIMAL(12, 2) AS safety_stock,
        (lost > 0)::SMALLINT AS is_stockout,
        (excess > 1e-7)::SMALLINT AS is_overstock,
        (${exact_cents: stockout_units * (unit_price - cost)})::DECIMAL(14, 2) AS lost_sales_value,
        (${exact_cents: on_hand_units * cost})::DECIMAL(14, 2) AS on_hand_value,
        (${exact_cents: overstock_units * cost})::DECIMAL(14, 2) AS overstock_value
    FROM (
        SELECT *, greatest(0, stock - (delay::BIGINT + 28) * rate) AS excess,
            unit_cost::DECIMAL(20, 2) AS cost
        FROM played JOIN policy USING (sku_id)
    )
)
