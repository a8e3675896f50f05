${series},
policy AS (
    SELECT *, tracking_type IS NOT DISTINCT FROM 'serialised' AS serialised,
        1.65 * sd_demand * sqrt(greatest(lead_time_days, 1)) AS safety_stock,
        mean_demand * lead_time_days + safety_stock AS reorder_point,
        greatest(reorder_point + 7 * mean_demand, if(serialised, 1, NULL)) AS order_up_to_level
    FROM dim_sku
    JOIN (
        SELECT sku_id, count(*)::INTEGER AS window_days,
            greatest(avg(demand_units), 0.001) AS mean_demand, stddev_pop(demand_units) AS sd_demand
        FROM series
        WHERE $value
        GROUP BY sku_id
    ) USING (sku_id)
    WHERE lead_time_days IS NOT NULL
)
