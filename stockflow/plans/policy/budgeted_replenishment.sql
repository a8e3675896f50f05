WITH RECURSIVE ${latest_rows},
queue AS MATERIALIZED (
    SELECT sku_id, row_number() OVER (ORDER BY coalesce(lost, 0) DESC, sku_id) AS priority,
        if(tracking_type = 'serialised', ceil(gap), gap)::DECIMAL(14, 2) AS need_units,
        (${exact_cents: need_units::DECIMAL(20, 2) * unit_cost})::DECIMAL(38, 2) AS need_value
    FROM (SELECT *, order_up_to_level - on_hand_units - in_transit_units AS gap FROM latest_rows)
    JOIN dim_sku USING (sku_id)
    WHERE gap > 0 AND unit_cost > 0
),
spending(priority, funded, remaining) AS (
    SELECT 0::BIGINT, false, sum(need_value) * 0.5 FROM queue
    UNION ALL
    SELECT queue.priority, need_value <= remaining,
        if(need_value <= remaining, remaining - need_value, remaining)
    FROM spending JOIN queue ON queue.priority = spending.priority + 1
)
SELECT queue.*, funded FROM queue JOIN spending USING (priority)
