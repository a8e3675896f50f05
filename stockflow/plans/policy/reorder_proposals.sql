WITH ${policy: day > days - 120},
${latest_rows},
needs AS (
    SELECT sku_id, supplier, on_hand_units, unit_cost,
        CASE
            WHEN in_transit_units > 0 OR on_hand_units > policy.reorder_point + 1e-7 THEN 0
            WHEN serialised THEN ceil(policy.order_up_to_level - on_hand_units - 1e-7)
            ELSE policy.order_up_to_level - on_hand_units
        END AS need
    FROM policy JOIN latest_rows USING (sku_id)
    WHERE lead_time_days >= 1 AND on_hand_units IS NOT NULL
)
SELECT sku_id, supplier, on_hand_units, (${near_cents: need})::DECIMAL(12, 2) AS order_units,
    (${exact_cents: order_units::DECIMAL(20, 2) * unit_cost})::DECIMAL(38, 2) AS order_value
FROM needs
