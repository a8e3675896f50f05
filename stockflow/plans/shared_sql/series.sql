series AS (
    SELECT sku_id, date, day, days, coalesce(demand_units, 0) AS demand_units
    FROM (
        SELECT sku_id, days, day, first_date + (day - 1)::INTEGER AS date
        FROM (
            SELECT sku_id, min(date) AS first_date, max(date) - min(date) + 1 AS days
            FROM fact_daily_demand
            GROUP BY sku_id
        ), unnest(generate_series(1, days)) AS calendar(day)
    )
    LEFT JOIN fact_daily_demand USING (sku_id, date)
)
