WITH ${purchase_orders}
SELECT purchase_orders.*, lead_days::BIGINT - lead_time_days AS delay_days,
    CASE
        WHEN receipt_count = 0 THEN 'unreceived'
        WHEN received_units < ordered_units THEN 'partial'
        ELSE 'complete'
    END AS status
FROM purchase_orders LEFT JOIN dim_sku USING (sku_id)
