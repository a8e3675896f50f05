SELECT stock_class, sku_count, whole::BIGINT AS total_demand, part AS total_sold,
    ${rounded_percent} AS service_level_pct, lost_sales_value, overstock_value
FROM (
    SELECT if(tracking_type = 'serialised', 'serialised', 'non-serialised') AS stock_class,
        count(DISTINCT sku_id) AS sku_count,
        coalesce(sum(demand_units), 0) AS whole,
        coalesce(sum(units_sold), 0) AS part,
        coalesce(sum(lost_sales_value), 0) AS lost_sales_value,
        coalesce(sum(overstock_value), 0) AS overstock_value
    FROM fact_inventory JOIN dim_sku USING (sku_id)
    GROUP BY stock_class
)
