WITH ${series},
windows AS (
    SELECT sku_id,
        sum(demand_units)
            OVER (PARTITION BY sku_id ORDER BY day ROWS lead_time_days - 1 PRECEDING)::BIGINT
            AS units
    FROM series JOIN dim_sku USING (sku_id)
    WHERE lead_time_days >= 1
    QUALIFY day >= lead_time_days
)
SELECT sku_id, count(*) AS window_count, avg(units) AS mean_lead_demand,
    max(units) AS max_lead_demand,
    list(units ORDER BY units)[(95 * window_count + 99) // 100] AS reorder_point
FROM windows
GROUP BY sku_id
