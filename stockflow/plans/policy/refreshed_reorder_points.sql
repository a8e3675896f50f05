WITH ${policy: day > days - 120},
in_force AS (
    SELECT sku_id, arg_max(reorder_point, date) AS current_reorder_point
    FROM fact_inventory
    WHERE reorder_point IS NOT NULL
    GROUP BY sku_id
)
SELECT sku_id, window_days, mean_demand, sd_demand, safety_stock, reorder_point, order_up_to_level,
    current_reorder_point, reorder_point / nullif(current_reorder_point, 0) AS change_ratio
FROM policy LEFT JOIN in_force USING (sku_id)
