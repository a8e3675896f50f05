WITH ${abc: date_trunc('quarter', date)::DATE}
SELECT now.period AS quarter, coalesce(earlier.abc_class, 'new') AS from_class,
    now.abc_class AS to_class, count(*) AS sku_count
FROM abc AS now
LEFT JOIN abc AS earlier
    ON earlier.sku_id = now.sku_id AND earlier.period = now.period - INTERVAL 3 MONTH
GROUP BY ALL
