WITH RECURSIVE ${series},
in_force AS (
    SELECT sku_id, reorder_point AS point, order_up_to_level AS top
    FROM fact_inventory
    WHERE point IS NOT NULL AND top IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY sku_id)
),
runs AS MATERIALIZED (
    SELECT sku_id, 0 AS scenario, day, date, demand_units, point, top, lead_time_days AS delay,
        tracking_type IS NOT DISTINCT FROM 'serialised' AS serialised
    FROM dim_sku JOIN in_force USING (sku_id) JOIN series USING (sku_id)
    WHERE lead_time_days >= 1
),
${full_opening},
${replayed}
SELECT ${movements}
FROM played
