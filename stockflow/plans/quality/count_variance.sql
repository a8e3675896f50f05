SELECT count_id, counted.sku_id, counted.date, counted_units, book.date AS book_date,
    book.on_hand_units AS book_units,
    (counted_units - book_units)::DECIMAL(14, 2) AS variance_units,
    (${exact_cents: variance_units::DECIMAL(20, 2) * unit_cost})::DECIMAL(38, 2) AS variance_value
FROM (
    SELECT DISTINCT count_id, sku_id, date, counted_units, unit_cost
    FROM stock_counts JOIN dim_sku USING (sku_id)
    WHERE date IS NOT NULL AND counted_units IS NOT NULL
) AS counted
ASOF LEFT JOIN (SELECT * FROM fact_inventory WHERE on_hand_units IS NOT NULL) AS book
    ON book.sku_id = counted.sku_id AND book.date <= counted.date
