WITH ${latest_rows}
SELECT sku_id, date, on_hand_units, days_of_cover, lead_time_days::BIGINT + 7 AS target_cover_days,
    reorder_point,
    CASE WHEN is_stockout = 1 THEN 'stockout' WHEN is_overstock = 1 THEN 'overstock' ELSE 'ok' END
        AS direction
FROM latest_rows JOIN dim_sku USING (sku_id)
