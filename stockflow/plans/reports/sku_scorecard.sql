SELECT sku_id, whole::BIGINT AS total_demand, ${rounded_percent} AS service_level_pct,
    round(part * unit_price)::BIGINT AS revenue, round(lost)::BIGINT AS total_lost_sales,
    ledger_days, stockout_days, overstock_days
FROM (
    SELECT sku_id, sum(units_sold) AS part, sum(demand_units) AS whole,
        sum(lost_sales_value) AS lost, count(*) AS ledger_days,
        count(*) FILTER (is_stockout = 1) AS stockout_days,
        count(*) FILTER (is_overstock = 1) AS overstock_days
    FROM fact_inventory
    GROUP BY sku_id
)
LEFT JOIN dim_sku USING (sku_id)
