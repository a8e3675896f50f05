WITH ${first_demand_lines},
delivered AS (
    SELECT * FROM first_demand_lines
    WHERE sku_id <> '' AND sku_id IN (SELECT sku_id FROM dim_sku UNION SELECT sku_id FROM raw_skus)
)
SELECT sku_id, date, coalesce(delivered.demand_units, stored.demand_units) AS demand_units,
    CASE
        WHEN delivered.demand_units IS NULL THEN 'kept'
        WHEN stored.demand_units IS NULL THEN 'inserted'
        WHEN stored.demand_units = delivered.demand_units THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM fact_daily_demand AS stored FULL JOIN delivered USING (sku_id, date)
