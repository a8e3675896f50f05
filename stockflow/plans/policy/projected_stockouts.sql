WITH ${series},
${latest_rows},
rates AS (
    SELECT sku_id, avg(demand_units) AS rate FROM series WHERE day > days - 28 GROUP BY sku_id
),
placed AS (
    SELECT sku_id, max(date) AS order_date
    FROM fact_inventory WHERE order_placed_units > 0 GROUP BY sku_id
),
supplied AS (
    SELECT *,
        CASE
            WHEN coalesce(in_transit_units, 0) <= 0 THEN 'no_order'
            WHEN order_date IS NULL THEN 'undated'
            WHEN order_date + lead_time_days <= date THEN 'overdue'
            ELSE 'on_schedule'
        END AS supply_status
    FROM latest_rows JOIN dim_sku USING (sku_id) LEFT JOIN placed USING (sku_id)
)
SELECT sku_id, date AS as_of, on_hand_units, on_hand_units / rate AS days_of_stock,
    CASE supply_status
        WHEN 'no_order' THEN lead_time_days
        WHEN 'on_schedule' THEN order_date + lead_time_days - date
        ELSE greatest(lead_time_days, 2)
    END::INTEGER AS days_to_supply,
    rate * (days_to_supply - 1) - on_hand_units AS units_short,
    units_short * (unit_price - unit_cost) AS margin_at_risk,
    supply_status, date < (SELECT max(date) - 28 FROM fact_inventory) AS is_stale
FROM supplied JOIN rates USING (sku_id)
WHERE lead_time_days >= 1 AND units_short > 1e-7
