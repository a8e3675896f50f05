WITH RECURSIVE ${policy: day <= 120},
runs AS MATERIALIZED (
    SELECT sku_id, scenario, day, demand_units, serialised, supplier,
        coalesce(unit_price - unit_cost, 0) AS margin, reorder_point AS point,
        order_up_to_level AS top,
        if(scenario = 'slow' AND max_lead_days > lead_time_days, max_lead_days, lead_time_days)
            AS delay
    FROM (SELECT *, unnest(['planned', 'slow']) AS scenario FROM policy)
    JOIN series USING (sku_id)
    LEFT JOIN supplier_terms USING (supplier)
    WHERE lead_time_days >= 1
),
${full_opening},
${replayed}
SELECT supplier, count(DISTINCT sku_id) AS sku_count,
    sum(lost * margin) FILTER (scenario = 'planned') AS planned_lost_value,
    sum(lost * margin) FILTER (scenario = 'slow') AS slow_lost_value
FROM played
GROUP BY supplier
