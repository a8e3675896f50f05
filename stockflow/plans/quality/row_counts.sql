SELECT 'dim_sku' AS table_name, count(*) AS row_count, count(DISTINCT sku_id) AS sku_count,
    NULL::DECIMAL(38, 2) AS total_units
FROM dim_sku
UNION ALL
SELECT 'fact_daily_demand', count(*), count(DISTINCT sku_id), coalesce(sum(demand_units), 0)::BIGINT
FROM fact_daily_demand
UNION ALL
SELECT 'fact_inventory', count(*), count(DISTINCT sku_id), coalesce(sum(on_hand_units), 0)
FROM fact_inventory
