SELECT short.sku_id,
    CASE
        WHEN in_transit_units <= greatest(order_placed_units, 0) THEN 'no_order'
        WHEN in_transit_units IS NULL OR order_date IS NULL OR lead_time_days IS NULL THEN 'unknown'
        WHEN date - order_date < lead_time_days THEN 'levels_too_low'
        ELSE 'late_delivery'
    END AS cause,
    count(*) AS stockout_days,
    coalesce(sum(stockout_units), 0) AS lost_units,
    coalesce(sum(lost_sales_value), 0) AS lost_sales_value
FROM (SELECT * FROM fact_inventory JOIN dim_sku USING (sku_id) WHERE is_stockout = 1) AS short
ASOF LEFT JOIN (
    SELECT sku_id, date AS order_date FROM fact_inventory WHERE order_placed_units > 0
) AS placed ON placed.sku_id = short.sku_id AND order_date < date
GROUP BY short.sku_id, cause
