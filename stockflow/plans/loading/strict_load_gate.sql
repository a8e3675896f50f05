WITH ${delivered_lines},
rules(table_name, rule) AS (
    SELECT 'raw_skus', unnest(['null_sku', 'duplicate_key'])
    UNION ALL
    SELECT 'raw_daily_demand',
        unnest(['null_sku', 'duplicate_key', 'bad_date', 'unknown_sku', 'bad_demand'])
    UNION ALL
    SELECT 'raw_inventory_ledger', unnest(['null_sku', 'duplicate_key', 'bad_date', 'unknown_sku'])
)
SELECT table_name, rule,
    count(*) FILTER (CASE rule
        WHEN 'null_sku' THEN null_sku
        WHEN 'duplicate_key' THEN NOT null_sku AND NOT bad_date AND line_no > first_line_no
        WHEN 'bad_date' THEN bad_date
        WHEN 'unknown_sku' THEN NOT null_sku AND unknown_sku
        ELSE bad_demand AND line_no = first_line_no AND NOT (null_sku OR bad_date OR unknown_sku)
    END) AS violations,
    violations > 0
        AND (rule IN ('bad_date', 'bad_demand') OR (rule = 'null_sku' AND table_name = 'raw_skus'))
        AS blocks_load
FROM rules LEFT JOIN delivered_lines USING (table_name)
GROUP BY table_name, rule
