WITH ${series}
SELECT sku_id, count(*)::INTEGER AS window_days, sum(demand_units)::BIGINT AS window_demand,
    greatest(avg(demand_units), 0.001) AS mean_demand, stddev_pop(demand_units) AS sd_demand
FROM series
WHERE day <= 120
GROUP BY sku_id
