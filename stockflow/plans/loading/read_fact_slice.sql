SELECT *
FROM fact_inventory
WHERE date BETWEEN DATE '2025-11-15' AND DATE '2026-01-15'
    AND sku_id IN (SELECT sku_id FROM dim_sku WHERE tracking_type = 'serialised')
