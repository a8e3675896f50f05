WITH ${series},
items AS (
    SELECT sku_id, category, unit_cost, early_mean,
        tracking_type IS NOT DISTINCT FROM 'serialised' AS serialised
    FROM dim_sku
    LEFT JOIN (
        SELECT sku_id, avg(demand_units) AS early_mean
        FROM series WHERE day <= 120 AND days >= 120 GROUP BY sku_id
    ) USING (sku_id)
    WHERE category IS NOT NULL AND unit_cost IS NOT NULL
),
neighbours AS (
    SELECT item.sku_id, peer.sku_id AS peer_id, peer.early_mean,
        row_number() OVER (
            PARTITION BY item.sku_id ORDER BY abs(item.unit_cost - peer.unit_cost), peer.sku_id
        ) AS place
    FROM items AS item
    LEFT JOIN (SELECT * FROM items WHERE early_mean IS NOT NULL) AS peer
        USING (category, serialised)
    WHERE item.early_mean IS NULL
    QUALIFY place <= 5
)
SELECT sku_id, count(peer_id)::INTEGER AS neighbour_count,
    arg_min(peer_id, place) AS nearest_sku_id, avg(early_mean) AS estimated_daily_demand
FROM neighbours
GROUP BY sku_id
