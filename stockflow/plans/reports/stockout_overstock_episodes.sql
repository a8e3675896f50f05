WITH flagged AS (
    SELECT sku_id, date, 'stockout' AS direction, lost_sales_value AS value
    FROM fact_inventory WHERE is_stockout = 1
    UNION ALL
    SELECT sku_id, date, 'overstock', overstock_value FROM fact_inventory WHERE is_overstock = 1
),
starts AS (
    SELECT *, lag(date) OVER (PARTITION BY sku_id, direction ORDER BY date) AS previous FROM flagged
),
episodes AS (
    SELECT *,
        max(date) FILTER (previous IS DISTINCT FROM date - 1)
            OVER (PARTITION BY sku_id, direction ORDER BY date) AS start_date
    FROM starts
)
SELECT sku_id, direction, start_date, max(date) AS end_date, count(*) AS days,
    end_date = max(as_of) AS ongoing,
    if(direction = 'stockout', sum(value), max(value)) AS episode_value
FROM episodes
JOIN (SELECT sku_id, max(date) AS as_of FROM fact_inventory GROUP BY sku_id) USING (sku_id)
GROUP BY sku_id, direction, start_date
