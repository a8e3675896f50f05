WITH unknown AS (
    SELECT sku_id, count(*) FILTER (source = 1) AS demand_lines,
        count(*) FILTER (source = 2) AS ledger_lines, count(*) FILTER (source = 3) AS event_rows,
        count(*) FILTER (source = 4) AS count_rows
    FROM (
        SELECT sku_id, 1 AS source FROM raw_daily_demand
        UNION ALL SELECT sku_id, 2 FROM raw_inventory_ledger
        UNION ALL SELECT sku_id, 3 FROM demand_events
        UNION ALL SELECT sku_id, 4 FROM stock_counts
    )
    ANTI JOIN dim_sku USING (sku_id)
    WHERE sku_id IS NOT NULL
    GROUP BY sku_id
),
letters(small, capital) AS (VALUES ('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))
SELECT *, (
    SELECT min(dim_sku.sku_id)
    FROM dim_sku, letters
    WHERE translate(trim(dim_sku.sku_id, ' '), small, capital)
        = translate(trim(unknown.sku_id, ' '), small, capital)
) AS suggested_sku_id
FROM unknown
