first_demand_lines AS (
    SELECT sku_id, day AS date, greatest(units, 0) AS demand_units, line_no
    FROM (
        SELECT sku_id, line_no, ${day: date} AS day,
            TRY_CAST(${truncated: demand_units} AS INTEGER) AS units
        FROM raw_daily_demand
        QUALIFY row_number() OVER (PARTITION BY sku_id, day ORDER BY line_no) = 1
    )
    WHERE day IS NOT NULL AND units IS NOT NULL
)
