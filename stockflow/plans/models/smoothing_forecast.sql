WITH RECURSIVE ${series},
trials(sku_id, alpha, day, days, level, squared_error) AS (
    SELECT sku_id, (0.01 * unnest(generate_series(1, 50)))::DECIMAL(3, 2), 28::BIGINT, days,
        avg(demand_units), 0::DOUBLE
    FROM series JOIN dim_sku USING (sku_id)
    WHERE day <= 28 AND days > 28 AND tracking_type IS DISTINCT FROM 'serialised'
    GROUP BY sku_id, days
    UNION ALL
    SELECT series.sku_id, alpha, series.day, series.days, level + alpha * (demand_units - level),
        squared_error + (demand_units - level) ** 2
    FROM trials JOIN series ON series.sku_id = trials.sku_id AND series.day = trials.day + 1
),
best AS (
    SELECT * FROM trials
    WHERE day = days
    QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY sku_id) * (1 + 1e-9)
)
SELECT sku_id, alpha, level AS daily_forecast, sqrt(squared_error / (days - 28)) AS rmse
FROM best
QUALIFY alpha = min(alpha) OVER (PARTITION BY sku_id)
