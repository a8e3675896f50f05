SELECT * FROM (
    SELECT 'fact_inventory' AS table_name, * FROM fact_inventory
    UNION ALL BY NAME
    SELECT 'fact_daily_demand' AS table_name, * FROM fact_daily_demand
)
WHERE sku_id IN ('ORG-1000', 'CRT-1001', 'BST-1002', 'drv-1003', 'REA-1004 ', 'ZZZ-0')
