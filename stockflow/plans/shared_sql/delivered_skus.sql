first_sku_lines AS (
    SELECT sku_id, sku_name, category, tracking_type, supplier,
        TRY_CAST(${number_text: COLUMNS('^unit_')} AS DECIMAL(10, 2)),
        TRY_CAST(${truncated: lead_time_days} AS INTEGER) AS lead_time_days,
        TRY_CAST(${number_text: COLUMNS('^(base|trend|weekly|noise)_')} AS DECIMAL(10, 3))
    FROM raw_skus
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY line_no) = 1
),
delivered_skus AS (SELECT * FROM first_sku_lines WHERE sku_id <> '')
