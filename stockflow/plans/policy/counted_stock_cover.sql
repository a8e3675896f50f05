WITH ${series},
rates AS (
    SELECT sku_id, date,
        greatest(0.1, avg(demand_units) OVER (PARTITION BY sku_id ORDER BY day ROWS 27 PRECEDING))
            AS rate
    FROM series
),
counted AS (
    SELECT sku_id, date, rate, unit_cost::DECIMAL(20, 2) AS cost,
        greatest(counted_units, 0) AS on_hand_units,
        on_hand_units - (lead_time_days::BIGINT + 28) * rate AS surplus,
        if(surplus < 0, 0, surplus) AS excess
    FROM stock_counts JOIN dim_sku USING (sku_id) JOIN rates USING (sku_id, date)
    WHERE counted_units IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY count_id DESC) = 1
)
SELECT sku_id, date, on_hand_units,
    (${near_tenths: on_hand_units / rate})::DECIMAL(12, 1) AS days_of_cover,
    (${near_cents: excess})::DECIMAL(12, 2) AS overstock_units,
    (excess > 1e-7)::SMALLINT AS is_overstock,
    (${exact_cents: on_hand_units * cost})::DECIMAL(38, 2) AS on_hand_value,
    (${exact_cents: overstock_units * cost})::DECIMAL(38, 2) AS overstock_value
FROM counted
