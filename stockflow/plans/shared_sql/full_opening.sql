opening AS (
    SELECT sku_id, scenario, 0.0 AS on_order, 0 AS due,
        greatest(0, CASE
            WHEN NOT serialised THEN top
            WHEN abs(top - floor(top) - 0.5) <= 1e-7 THEN round(top / 2) * 2
            ELSE round(top)
        END) AS stock
    FROM runs
    WHERE day = 1
)
