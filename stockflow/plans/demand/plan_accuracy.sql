WITH sku_days AS (
    SELECT *, date - min(date) OVER (PARTITION BY sku_id) AS t FROM fact_daily_demand
),
${planned}
SELECT sku_id, count(*) AS days, sum(demand_units)::BIGINT AS actual_units,
    sum(expected_units) AS planned_units,
    100 * sum(abs(demand_units - expected_units)) / nullif(actual_units, 0) AS error_pct
FROM planned
GROUP BY sku_id
