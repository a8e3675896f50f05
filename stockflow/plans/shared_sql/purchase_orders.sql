purchase_orders AS (
    SELECT placed.sku_id, order_date, ordered_units, count(receipt.date) AS receipt_count,
        coalesce(sum(receipt.received_units), 0) AS received_units,
        (min(receipt.date) - order_date)::INTEGER AS lead_days
    FROM (
        SELECT sku_id, date AS order_date, order_placed_units AS ordered_units,
            lead(date, 1, DATE '9999-12-31') OVER (PARTITION BY sku_id ORDER BY date) AS next_order
        FROM fact_inventory
        WHERE order_placed_units > 0
    ) AS placed
    LEFT JOIN (SELECT * FROM fact_inventory WHERE received_units > 0) AS receipt
        ON receipt.sku_id = placed.sku_id
        AND receipt.date > order_date AND receipt.date <= next_order
    GROUP BY placed.sku_id, order_date, ordered_units
)
