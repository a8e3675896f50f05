WITH sku_days AS (
    SELECT sku_id, t, DATE '2024-06-01' + t::INTEGER AS date
    FROM (SELECT sku_id, unnest(range(731)) AS t FROM dim_sku)
),
${planned}
SELECT sku_id, date, expected_units FROM planned
