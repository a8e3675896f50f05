runs AS MATERIALIZED (
    SELECT sku_id, z * 100 + review_period * 1000 AS scenario, z, review_period, day, demand_units,
        serialised, unit_cost, lead_time_days AS delay,
        mean_demand * delay + z * sd_demand * sqrt(delay) AS point,
        greatest(point + review_period * mean_demand, if(serialised, 1, NULL)) AS top
    FROM scenarios, policy JOIN series USING (sku_id)
    WHERE lead_time_days >= 1
)
