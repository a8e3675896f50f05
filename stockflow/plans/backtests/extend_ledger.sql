WITH RECURSIVE ${requests},
opening AS (
    SELECT sku_id, 0 AS scenario, on_hand_units AS stock, greatest(in_transit_units, 0) AS on_order,
        reorder_point AS point, order_up_to_level AS top, lead_time_days AS delay,
        tracking_type IS NOT DISTINCT FROM 'serialised' AS serialised,
        greatest(1, delay - (date - max(date) FILTER (order_placed_units > 0) OVER so_far)) AS due
    FROM fact_inventory JOIN dim_sku USING (sku_id)
    WINDOW so_far AS (PARTITION BY sku_id ORDER BY date)
    QUALIFY date = DATE '2026-03-31' AND delay >= 1 AND stock + point + top IS NOT NULL
),
runs AS MATERIALIZED (
    SELECT sku_id, scenario, point, top, delay, serialised, day, date,
        coalesce(sum(demand_units), 0) AS demand_units
    FROM (
        SELECT *, DATE '2026-03-31' + day::INTEGER AS date
        FROM (SELECT *, unnest(generate_series(1, 91)) AS day FROM opening)
    )
    LEFT JOIN requests USING (sku_id, date)
    GROUP BY ALL
),
${replayed}
SELECT ${movements}
FROM played
