SELECT (SELECT count(*) FROM dim_sku) AS sku_rows,
    (SELECT count(*) FROM fact_daily_demand) AS demand_rows,
    count(*) AS ledger_rows, sum(demand_units)::BIGINT AS total_demand,
    sum(units_sold) AS total_sold, total_sold / nullif(total_demand, 0) AS service_level
FROM fact_inventory
