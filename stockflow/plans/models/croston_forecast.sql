WITH ${series},
smoothed AS (
    SELECT sku_id, count(*) AS demand_days,
        list_reduce(list(size ORDER BY day), lambda so_far, next: 0.9 * so_far + 0.1 * next)
            AS smoothed_size,
        list_reduce(list(wait ORDER BY day), lambda so_far, next: 0.9 * so_far + 0.1 * next)
            AS smoothed_interval
    FROM (
        SELECT sku_id, day, demand_units::DOUBLE AS size,
            (day - lag(day, 1, 0) OVER (PARTITION BY sku_id ORDER BY day))::DOUBLE AS wait
        FROM series
        WHERE demand_units > 0
    )
    GROUP BY sku_id
)
SELECT sku_id, coalesce(demand_days, 0) AS demand_days, smoothed_size, smoothed_interval,
    coalesce(smoothed_size / smoothed_interval, 0) AS daily_forecast,
    daily_forecast * lead_time_days AS lead_time_forecast
FROM dim_sku SEMI JOIN fact_daily_demand USING (sku_id) LEFT JOIN smoothed USING (sku_id)
WHERE tracking_type = 'serialised'
