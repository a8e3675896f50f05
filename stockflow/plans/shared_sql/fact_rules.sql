count(*) - count(sku_id) AS null_sku_id,
count(*) - count(date) AS null_date,
count(date || sku_id) - count(DISTINCT date || sku_id) AS duplicate_key,
count(sku_id) FILTER (NOT EXISTS (SELECT 1 FROM dim_sku WHERE dim_sku.sku_id = fact.sku_id))
    AS unknown_sku
