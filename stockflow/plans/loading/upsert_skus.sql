WITH ${delivered_skus}
SELECT delivered.*,
    CASE
        WHEN stored.sku_id IS NULL THEN 'inserted'
        WHEN stored IS NOT DISTINCT FROM delivered THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM delivered_skus AS delivered LEFT JOIN dim_sku AS stored ON stored.sku_id = delivered.sku_id
UNION ALL
SELECT *, 'kept' FROM dim_sku ANTI JOIN delivered_skus USING (sku_id)
