WITH ${first_ledger_lines}
SELECT date_trunc('month', date)::DATE AS month, count(*) AS row_count,
    count(DISTINCT sku_id) AS sku_count, coalesce(sum(stockout_units), 0) AS total_stockout_units
FROM first_ledger_lines SEMI JOIN raw_skus USING (sku_id)
GROUP BY month
