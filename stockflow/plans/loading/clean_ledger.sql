WITH ${first_ledger_lines}
SELECT * FROM first_ledger_lines SEMI JOIN raw_skus USING (sku_id)
