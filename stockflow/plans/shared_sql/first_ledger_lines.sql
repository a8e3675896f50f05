typed_ledger_lines AS (
    SELECT sku_id, ${day: date} AS day,
        TRY_CAST(${truncated: demand_units} AS INTEGER) AS demand_units,
        TRY_CAST(${number_text: COLUMNS('^(units_sold|[^d].*_units)$')} AS DECIMAL(12, 2)),
        TRY_CAST(${number_text: days_of_cover} AS DECIMAL(12, 1)) AS days_of_cover,
        TRY_CAST(${number_text: COLUMNS('_(point|level|stock)$')} AS DECIMAL(12, 2)),
        TRY_CAST(${truncated: COLUMNS('^is_')} AS SMALLINT),
        TRY_CAST(${number_text: COLUMNS('_value$')} AS DECIMAL(14, 2))
    FROM raw_inventory_ledger
    QUALIFY row_number() OVER (PARTITION BY sku_id, day ORDER BY line_no) = 1
),
first_ledger_lines AS (
    SELECT sku_id, day AS date, * EXCLUDE (sku_id, day) REPLACE (
        if(on_hand_units < 0, 0, on_hand_units) AS on_hand_units,
        if(stockout_units < 0, 0, stockout_units) AS stockout_units
    )
    FROM typed_ledger_lines
    WHERE day IS NOT NULL AND sku_id <> ''
)
