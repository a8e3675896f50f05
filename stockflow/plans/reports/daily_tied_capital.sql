WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM fact_inventory
),
live AS (
    SELECT sku_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM fact_inventory
    GROUP BY sku_id
),
filled AS (
    SELECT sku_id, date, booked.date IS NULL AS carried,
        last(on_hand_value IGNORE NULLS) OVER so_far AS on_hand_value,
        last(overstock_value IGNORE NULLS) OVER so_far AS overstock_value
    FROM live LEFT JOIN fact_inventory AS booked USING (sku_id, date)
    WINDOW so_far AS (PARTITION BY sku_id ORDER BY date)
)
SELECT date, count(sku_id) AS live_skus, count(*) FILTER (carried) AS carried_skus,
    coalesce(sum(on_hand_value), 0) AS on_hand_value,
    coalesce(sum(overstock_value), 0) AS overstock_value
FROM calendar LEFT JOIN filled USING (date)
GROUP BY date
