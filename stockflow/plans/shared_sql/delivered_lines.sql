delivered_lines AS (
    SELECT *,
        nullif(sku_id, '') IS NULL AS null_sku,
        table_name <> 'raw_skus' AND day IS NULL AS bad_date,
        NOT EXISTS (SELECT 1 FROM raw_skus WHERE raw_skus.sku_id = lines.sku_id) AS unknown_sku,
        first(line_no) OVER same_key AS first_line_no,
        first(content) OVER same_key AS first_content
    FROM (
        SELECT 'raw_skus' AS table_name, line_no, sku_id, NULL::DATE AS day, false AS bad_demand,
            [*COLUMNS(* EXCLUDE (line_no))] AS content
        FROM raw_skus
        UNION ALL
        SELECT 'raw_daily_demand', line_no, sku_id, ${day: date},
            TRY_CAST(${truncated: demand_units} AS INTEGER) IS NULL, [demand_units]
        FROM raw_daily_demand
        UNION ALL
        SELECT 'raw_inventory_ledger', line_no, sku_id, ${day: date}, false,
            [*COLUMNS(* EXCLUDE (line_no, date))]
        FROM raw_inventory_ledger
    ) AS lines
    WINDOW same_key AS (PARTITION BY table_name, sku_id, day ORDER BY line_no)
)
