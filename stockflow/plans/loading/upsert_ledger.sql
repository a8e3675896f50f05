WITH ${first_ledger_lines},
delivered AS (
    SELECT * FROM first_ledger_lines
    WHERE sku_id IN (SELECT sku_id FROM dim_sku UNION SELECT sku_id FROM raw_skus)
),
merged AS (
    SELECT *, 'inserted' AS action FROM delivered ANTI JOIN fact_inventory USING (sku_id, date)
    UNION ALL
    SELECT *, 'replaced' FROM delivered SEMI JOIN fact_inventory USING (sku_id, date)
    UNION ALL
    SELECT *, 'kept' FROM fact_inventory ANTI JOIN delivered USING (sku_id, date)
)
SELECT sku_id, count(*) AS row_count,
    count(*) FILTER (action = 'inserted') AS inserted_rows,
    count(*) FILTER (action = 'replaced') AS replaced_rows,
    max(date) AS last_date,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
    coalesce(sum(units_sold), 0) AS total_sold,
    coalesce(sum(on_hand_units), 0) AS total_on_hand,
    coalesce(sum(lost_sales_value), 0) AS total_lost_sales
FROM merged
GROUP BY sku_id
