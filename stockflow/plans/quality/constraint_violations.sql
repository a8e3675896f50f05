WITH counted AS (
    SELECT 'dim_sku' AS table_name, count(*) - count(sku_id) AS null_sku_id,
        count(sku_id) - count(DISTINCT sku_id) AS duplicate_key
    FROM dim_sku
    UNION ALL BY NAME
    SELECT 'fact_daily_demand' AS table_name, ${fact_rules},
        count(*) - count(demand_units) AS null_demand_units
    FROM fact_daily_demand AS fact
    UNION ALL BY NAME
    SELECT 'fact_inventory' AS table_name, ${fact_rules}
    FROM fact_inventory AS fact
)
SELECT * FROM counted UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
