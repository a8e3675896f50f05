SELECT ['month_category', 'month', 'category', 'total'][grouping(month, category) + 1] AS grain,
    month, category, count(DISTINCT sku_id) AS sku_count,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
    coalesce(sum(units_sold), 0) AS total_sold,
    coalesce(sum(lost_sales_value), 0) AS lost_sales_value,
    100 * total_sold / nullif(total_demand, 0) AS service_level_pct,
    count(*) FILTER (is_stockout = 1) AS stockout_rows,
    count(*) FILTER (is_overstock = 1) AS overstock_rows
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM fact_inventory)
JOIN dim_sku USING (sku_id)
GROUP BY CUBE (month, category)
HAVING count(*) > 0
