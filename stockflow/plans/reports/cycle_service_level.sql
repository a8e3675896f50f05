WITH receipts AS (
    SELECT sku_id, date AS began, lead(date) OVER (PARTITION BY sku_id ORDER BY date) AS following
    FROM fact_inventory
    WHERE received_units > 0
),
closed AS (
    SELECT sku_id, following - began AS days, bool_or(is_stockout = 1) AS short
    FROM receipts JOIN fact_inventory USING (sku_id)
    WHERE date >= began AND date < following
    GROUP BY sku_id, began, following
)
SELECT sku_id, count(*) AS cycles, count(*) FILTER (short) AS short_cycles,
    avg(days) AS mean_cycle_days, 100 * (cycles - short_cycles) / cycles AS cycle_service_pct,
    20 * short_cycles <= cycles AS meets_target
FROM closed
GROUP BY sku_id
