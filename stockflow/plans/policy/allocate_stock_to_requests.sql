WITH ${requests},
${latest_rows},
queue AS (
    SELECT event_id, sku_id, requests.demand_units,
        greatest(on_hand_units, 0) AS stock, greatest(in_transit_units, 0) AS transit,
        (sum(requests.demand_units) OVER (PARTITION BY sku_id ORDER BY requested_at, event_id))
            ::BIGINT AS through
    FROM requests JOIN latest_rows USING (sku_id)
)
SELECT event_id, sku_id, demand_units,
    (least(through, stock) - least(through - demand_units, stock))::DECIMAL(12, 2) AS from_stock,
    (least(through, stock + transit) - least(through - demand_units, stock + transit) - from_stock)
        ::DECIMAL(12, 2) AS from_transit,
    (demand_units - from_stock - from_transit)::DECIMAL(12, 2) AS uncovered_units
FROM queue
