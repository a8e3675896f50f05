SELECT sku_id, ${rounded_percent} AS service_level_pct, whole::BIGINT AS total_demand
FROM (
    SELECT sku_id, sum(units_sold) AS part, sum(demand_units) AS whole
    FROM fact_inventory
    GROUP BY sku_id
)
