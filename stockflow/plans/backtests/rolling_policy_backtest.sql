WITH RECURSIVE ${policy: day <= 120},
revisions AS (
    SELECT sku_id, day + 1 AS revised_on, greatest(avg(demand_units) OVER lately, 0.001) AS mean,
        stddev_pop(demand_units) OVER lately AS sd
    FROM series
    WINDOW lately AS (PARTITION BY sku_id ORDER BY day ROWS 119 PRECEDING)
),
runs AS MATERIALIZED (
    SELECT sku_id, scenario, day, demand_units, serialised, lead_time_days AS delay,
        coalesce(mean * delay + 1.65 * sd * sqrt(delay), reorder_point) AS point,
        greatest(point + 7 * coalesce(mean, mean_demand), if(serialised, 1, NULL)) AS top
    FROM (
        SELECT *, if(scenario = 'rolling' AND day > 120, day - (day - 121) % 28, NULL) AS revised_on
        FROM (SELECT *, unnest(['frozen', 'rolling']) AS scenario FROM series)
    )
    JOIN policy USING (sku_id)
    LEFT JOIN revisions USING (sku_id, revised_on)
    WHERE lead_time_days >= 1
),
${full_opening},
${replayed}
SELECT sku_id, scenario AS policy, sum(lost) AS lost_units,
    count(*) FILTER (lost > 0) AS stockout_days, count(*) FILTER (ordered > 0) AS order_count,
    avg(stock) AS mean_stock
FROM played
GROUP BY sku_id, scenario
