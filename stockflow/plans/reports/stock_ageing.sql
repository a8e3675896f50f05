WITH stock AS (
    SELECT sku_id, date AS as_of, on_hand_units AS stock
    FROM fact_inventory
    WHERE on_hand_units IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY sku_id)
),
lots AS (
    SELECT sku_id, date AS receipt_date, as_of,
        least(
            received_units,
            stock + received_units
                - sum(received_units) OVER (PARTITION BY sku_id ORDER BY date DESC)
        ) AS units
    FROM stock JOIN fact_inventory USING (sku_id)
    WHERE date <= as_of AND received_units > 0
    QUALIFY units > 0
)
SELECT sku_id, receipt_date, as_of, units::DECIMAL(12, 2) AS units,
    (as_of - receipt_date)::INTEGER AS age_days
FROM lots
UNION ALL
SELECT sku_id, NULL, as_of, (stock - coalesce(sum(units), 0))::DECIMAL(12, 2) AS older, NULL
FROM stock LEFT JOIN lots USING (sku_id, as_of)
GROUP BY sku_id, as_of, stock
HAVING older > 0
