WITH RECURSIVE ${policy: day <= 120},
scenarios AS (
    SELECT z, unnest([7, 14, 28]) AS review_period
    FROM unnest([0.84, 1.28, 1.65, 2.33]) AS factors(z)
),
${scenario_runs},
${full_opening},
${replayed}
SELECT z, review_period, sum(lost) AS lost_units,
    100 * (1 - sum(lost) / nullif(sum(asked), 0)) AS service_level_pct,
    sum(orders)::BIGINT AS order_count, sum(stock_value) AS mean_stock_value
FROM (
    SELECT z, review_period, sum(lost) AS lost, sum(demand_units) AS asked,
        count(*) FILTER (ordered > 0) AS orders, avg(stock * coalesce(unit_cost, 0)) AS stock_value
    FROM played
    GROUP BY sku_id, z, review_period
)
GROUP BY z, review_period
