WITH differences AS (
    SELECT today.sku_id, today.date,
        today.units_sold + today.stockout_units - today.demand_units AS demand_split,
        today.on_hand_units - eve.on_hand_units - today.received_units + today.units_sold
            AS stock_balance,
        today.in_transit_units - eve.in_transit_units - today.order_placed_units
            + today.received_units AS transit_balance,
        if(today.is_stockout = 0, today.stockout_units, NULL) AS stockout_flag,
        if(today.is_overstock = 0, today.overstock_units, NULL) AS overstock_flag
    FROM fact_inventory AS today
    LEFT JOIN fact_inventory AS eve ON eve.sku_id = today.sku_id AND eve.date = today.date - 1
)
SELECT sku_id, date, rule, difference::DECIMAL(14, 2) AS difference
FROM differences UNPIVOT (difference FOR rule IN (COLUMNS(* EXCLUDE (sku_id, date))))
WHERE if(rule LIKE '%flag', difference > 0, abs(difference) > 0.02)
