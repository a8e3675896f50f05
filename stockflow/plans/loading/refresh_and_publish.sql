WITH ${delivered_skus},
${first_ledger_lines},
merged_skus AS (FROM delivered_skus UNION ALL FROM dim_sku ANTI JOIN delivered_skus USING (sku_id)),
delivered AS (FROM first_ledger_lines SEMI JOIN merged_skus USING (sku_id)),
merged AS (FROM delivered UNION ALL FROM fact_inventory ANTI JOIN delivered USING (sku_id, date)),
flags AS (
    SELECT sku_id, date, is_merged,
        CASE WHEN is_stockout = 1 THEN 'stockout' WHEN is_overstock = 1 THEN 'overstock' ELSE 'ok' END
            AS flag
    FROM (SELECT *, true AS is_merged FROM merged UNION ALL SELECT *, false FROM fact_inventory)
),
states AS (
    SELECT sku_id, arg_max(flag, date) FILTER (NOT is_merged) AS previous_direction,
        arg_max(flag, date) FILTER (is_merged) AS direction
    FROM flags GROUP BY sku_id
),
classes AS (
    WITH fact_inventory AS (FROM merged), dim_sku AS (FROM merged_skus), ${abc: 0} FROM abc
)
SELECT states.*, revenue, abc_class FROM states JOIN classes USING (sku_id)
