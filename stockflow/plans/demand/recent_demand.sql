WITH ${series}
SELECT sku_id, date, demand_units, (count(*) OVER four_weeks)::INTEGER AS window_days,
    avg(demand_units) OVER four_weeks AS recent_demand
FROM series
WINDOW four_weeks AS (PARTITION BY sku_id ORDER BY date ROWS 27 PRECEDING)
