sku_id, date, demand_units::INTEGER AS demand_units,
    (${near_cents: demand_units - lost})::DECIMAL(12, 2) AS units_sold,
    (${near_cents: lost})::DECIMAL(12, 2) AS stockout_units,
    (${near_cents: stock})::DECIMAL(12, 2) AS on_hand_units,
    (${near_cents: on_order})::DECIMAL(12, 2) AS in_transit_units,
    (${near_cents: ordered})::DECIMAL(12, 2) AS order_placed_units,
    (${near_cents: received})::DECIMAL(12, 2) AS received_units
