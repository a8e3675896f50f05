WITH ${purchase_orders},
losses AS (
    SELECT supplier AS loser, coalesce(sum(lost_sales_value), 0) AS lost_sales_value
    FROM dim_sku LEFT JOIN fact_inventory USING (sku_id)
    GROUP BY supplier
)
SELECT supplier, count(DISTINCT sku_id) AS sku_count, count(order_date) AS order_count,
    count(lead_days) AS received_orders, avg(lead_days) AS mean_lead_days,
    list(lead_days ORDER BY lead_days NULLS LAST)[(9 * received_orders + 9) // 10] AS p90_lead_days,
    if(max_lead_days IS NULL, NULL, count(*) FILTER (lead_days > max_lead_days)) AS late_orders,
    lost_sales_value
FROM dim_sku
LEFT JOIN purchase_orders USING (sku_id)
LEFT JOIN supplier_terms USING (supplier)
JOIN losses ON loser IS NOT DISTINCT FROM dim_sku.supplier
GROUP BY supplier, max_lead_days, lost_sales_value
