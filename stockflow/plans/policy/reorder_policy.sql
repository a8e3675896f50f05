WITH ${policy: day <= 120}
SELECT sku_id, window_days, mean_demand, sd_demand, safety_stock, reorder_point, order_up_to_level,
    lead_time_days::BIGINT + 7 AS target_cover_days, lead_time_days::BIGINT + 28 AS overstock_days
FROM policy
