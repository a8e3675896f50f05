WITH balances AS (SELECT sku_id, date, on_hand_units FROM fact_inventory WHERE on_hand_units NOTNULL),
months AS (
    SELECT sku_id, min(date) AS first_date, arg_min(on_hand_units, date) AS first_units,
        unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))::DATE
            AS month
    FROM balances GROUP BY sku_id
),
closed AS (
    SELECT months.sku_id, month, date AS closed_on, on_hand_units AS closing_units,
        coalesce(lag(date) OVER in_order, first_date) AS opened_on,
        coalesce(lag(on_hand_units) OVER in_order, first_units) AS opening_units
    FROM months ASOF JOIN balances ON months.sku_id = balances.sku_id AND last_day(month) >= date
    WINDOW in_order AS (PARTITION BY months.sku_id ORDER BY month)
),
moved AS (
    SELECT closed.sku_id, month, opening_units, closing_units,
        coalesce(sum(received_units), 0) AS received, coalesce(sum(units_sold), 0) AS sold,
        any_value(closed_on - opened_on) - count(date) AS missing_days
    FROM closed LEFT JOIN fact_inventory AS days
        ON days.sku_id = closed.sku_id AND date > opened_on AND date <= closed_on
    GROUP BY ALL
)
SELECT sku_id, month, opening_units, received AS received_units, sold AS units_sold,
    closing_units - opening_units - received + sold AS unexplained_units,
    closing_units, missing_days,
    (${exact_cents: closing_units::DECIMAL(20, 2) * unit_cost})::DECIMAL(38, 2) AS closing_value,
    (${exact_cents: unexplained_units::DECIMAL(20, 2) * unit_cost})::DECIMAL(38, 2)
        AS unexplained_value
FROM moved LEFT JOIN dim_sku USING (sku_id)
