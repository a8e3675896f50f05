SELECT (SELECT count(*) FROM dim_sku) AS sku_count,
    (SELECT count(*) FROM dim_sku WHERE tracking_type = 'serialised') AS serialised_skus,
    (SELECT count(*) FROM dim_sku WHERE tracking_type IS DISTINCT FROM 'serialised') AS other_skus,
    (SELECT count(*) FROM fact_daily_demand) AS demand_rows,
    (SELECT count(DISTINCT date) FROM fact_daily_demand) AS demand_days,
    count(*) AS ledger_rows,
    coalesce(sum(is_stockout), 0)::BIGINT AS stockout_rows,
    coalesce(sum(is_overstock), 0)::BIGINT AS overstock_rows,
    stockout_rows / nullif(ledger_rows, 0) AS stockout_share,
    overstock_rows / nullif(ledger_rows, 0) AS overstock_share,
    coalesce(sum(lost_sales_value), 0) AS lost_sales_value,
    coalesce(sum(overstock_value), 0) AS overstock_value,
    coalesce(sum(overstock_value) FILTER (tracking_type = 'serialised'), 0)
        / nullif(sum(overstock_value), 0) AS serialised_overstock_share
FROM fact_inventory LEFT JOIN dim_sku USING (sku_id)
