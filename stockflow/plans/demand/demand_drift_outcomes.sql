WITH ${series}
SELECT sku_id,
    (sum(series.demand_units) FILTER (day <= 120))::BIGINT AS early_demand,
    (sum(series.demand_units) FILTER (day > days - 120))::BIGINT AS late_demand,
    late_demand / nullif(early_demand, 0) AS drift_ratio,
    ['shrinking', 'flat', 'growing'][2 + sign(late_demand - early_demand)] AS drift,
    count(*) FILTER (day > days - 120 AND is_stockout = 1) AS stockout_days,
    count(*) FILTER (day > days - 120 AND is_overstock = 1) AS overstock_days,
    coalesce(sum(lost_sales_value) FILTER (day > days - 120), 0) AS lost_sales_value
FROM series LEFT JOIN fact_inventory USING (sku_id, date)
WHERE days >= 240
GROUP BY sku_id
