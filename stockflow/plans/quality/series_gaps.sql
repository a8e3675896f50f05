SELECT table_name, sku_id, previous + 1 AS gap_start, date - 1 AS gap_end,
    (date - previous - 1)::INTEGER AS missing_days
FROM (
    SELECT *, lag(date) OVER (PARTITION BY table_name, sku_id ORDER BY date) AS previous
    FROM (
        SELECT 'fact_daily_demand' AS table_name, sku_id, date FROM fact_daily_demand
        UNION ALL
        SELECT 'fact_inventory', sku_id, date FROM fact_inventory
    )
)
WHERE missing_days > 0
