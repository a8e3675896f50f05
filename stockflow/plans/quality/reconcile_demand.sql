SELECT sku_id, date,
    CASE
        WHEN booked.date IS NULL THEN 'no_ledger_row'
        WHEN asked.date IS NULL THEN 'no_demand_row'
        WHEN booked.demand_units IS NULL THEN 'ledger_null'
        WHEN booked.demand_units <> asked.demand_units THEN 'differs'
    END AS issue,
    asked.demand_units, booked.demand_units AS ledger_demand_units
FROM fact_daily_demand AS asked FULL JOIN fact_inventory AS booked USING (sku_id, date)
WHERE issue IS NOT NULL
