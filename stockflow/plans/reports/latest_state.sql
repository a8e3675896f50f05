WITH ${latest_rows}
SELECT sku_id, date AS as_of, on_hand_units, in_transit_units, days_of_cover, reorder_point,
    order_up_to_level, overstock_value, is_stockout, is_overstock, lost AS lost_sales_to_date
FROM latest_rows
